SELECT kind, split, omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z,
    list_transform(log_values, lambda x: 10 ^ x) AS spectrum
FROM examples

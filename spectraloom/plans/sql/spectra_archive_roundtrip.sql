SELECT kind, split, row_number() OVER (PARTITION BY kind, split ORDER BY row_id) - 1 AS row_pos,
    omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z, log_values
FROM prepared_params
JOIN prepared_spectra USING (row_id, kind, split)
WHERE len(log_values) = 420 AND list_count(log_values) = 420

SELECT config_id, z, point_idx, k,
    1e15 * a_s * k ^ n_s / (h ^ 3 * (1 + (10 * k / (omega_b + omega_cdm)) ^ 2) ^ 2 * (1 + z) ^ 2) AS a_linear,
    a_linear * (1 + 3 * k ^ 0.75 / (1 + z)) AS a_nonlinear,
    1.01 * a_linear AS b_linear,
    1.01 * a_nonlinear AS b_nonlinear,
    0.01::DOUBLE AS rel_diff
FROM requested_points
WHERE solver = 'a' AND flavor = 'linear' AND isfinite(n_s)
    AND len([x FOR x IN [omega_b, omega_cdm, a_s] IF isfinite(x) AND x > 0]) = 3

-- What the stand-in solver gives for every design sample.
SELECT sample_id, omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z,
    if(solvable, 'ok', 'failed') AS status,
    CASE WHEN solvable THEN list_transform(axis, lambda k: 1e5 * exp(ln10_10_a_s) * k ^ n_s
        / (h ^ 3 * (1 + (10 * k / (omega_b + omega_cdm)) ^ 2) ^ 2 * (1 + z) ^ 2)) END AS linear,
    CASE WHEN solvable THEN list_transform(axis, lambda k: 1 + c_min * k ^ eta_0 / (1 + z)) END AS boost
FROM (SELECT *, (SELECT list(k ORDER BY mode_idx) FROM k_modes) AS axis FROM design_samples)
JOIN (SELECT sample_id, bool_and(inside) AS solvable FROM design_values GROUP BY sample_id) USING (sample_id)

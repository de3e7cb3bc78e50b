-- Every design sample with its number of clean records per kind.
SELECT sample_id,
    count(*) FILTER (kind = 'linear') AS n_linear,
    count(*) FILTER (kind = 'boost') AS n_boost
FROM design_samples
LEFT JOIN clean_records USING (omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z)
GROUP BY sample_id

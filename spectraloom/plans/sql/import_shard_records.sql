SELECT file_name, line_no, kind,
    row_number() OVER (PARTITION BY kind ORDER BY file_name, line_no) - 1 AS record_no,
    sample_id, omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z, spectrum
FROM records
LEFT JOIN (
    SELECT omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z, min(sample_id) AS sample_id
    FROM design_samples
    WHERE isfinite(COLUMNS(* EXCLUDE (sample_id)))
    GROUP BY ALL
) USING (omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z)

WITH samples AS (
    SELECT kind, omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z,
        count(*) AS n_records, count(DISTINCT spectrum) AS n_versions, list(spectrum) AS spectra
    FROM clean_records
    GROUP BY ALL
)
SELECT file_name, line_no, kind, omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z, n_records, n_versions,
    list_max(list_transform(
        list_transform(range(1, 421), lambda i: list_transform(spectra, lambda version: version[i])),
        lambda at_mode: (list_max(at_mode) - list_min(at_mode)) / list_min(at_mode)
    )) AS max_spread
FROM samples
JOIN first_records USING (kind, omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z)
WHERE n_records > 1

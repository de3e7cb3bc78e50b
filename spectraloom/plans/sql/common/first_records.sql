-- The first clean record of each sample and kind.
SELECT *
FROM clean_records
QUALIFY row_number() OVER (PARTITION BY kind, omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z ORDER BY file_name, line_no) = 1

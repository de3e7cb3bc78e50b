SELECT kind, omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z, spectrum, file_name, line_no, written_at
FROM clean_records
QUALIFY row_number() OVER (
    PARTITION BY kind, omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z
    ORDER BY written_at DESC NULLS LAST, file_name DESC, line_no DESC
) = 1

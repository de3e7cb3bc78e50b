SELECT file_name, line_no, written_at, kind, omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z,
    list_transform(spectrum, lambda x: log10(x)) AS log_values
FROM clean_records

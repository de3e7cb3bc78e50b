SELECT l.file_name AS linear_file, l.line_no AS linear_line, omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z,
    list_transform(l.spectrum, lambda x, i: x * b.spectrum[i]) AS nonlinear
FROM first_records AS l
JOIN first_records AS b USING (omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z)
WHERE l.kind = 'linear' AND b.kind = 'boost'

SELECT l.file_name AS linear_file, l.line_no AS linear_line, b.file_name AS boost_file, b.line_no AS boost_line,
    omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z,
    list_transform(l.spectrum, lambda x, i: x * b.spectrum[i]) AS nonlinear
FROM clean_records AS l
JOIN clean_records AS b USING (omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z)
WHERE l.kind = 'linear' AND b.kind = 'boost' AND abs(epoch(l.written_at) - epoch(b.written_at)) <= 300

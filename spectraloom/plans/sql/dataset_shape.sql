SELECT kind, split,
    count(p.row_id) AS n_param_rows,
    count(s.row_id) AS n_spectrum_rows,
    min(len(log_values))::INT AS min_modes,
    max(len(log_values))::INT AS max_modes,
    count(s.row_id) FILTER (len(log_values) IS DISTINCT FROM (SELECT count(*) FROM k_modes)) AS n_wrong_length
FROM prepared_params AS p
FULL JOIN prepared_spectra AS s USING (row_id, kind, split)
GROUP BY ALL

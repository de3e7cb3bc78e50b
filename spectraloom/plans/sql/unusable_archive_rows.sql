WITH spectra AS (
    SELECT *, (len(log_values) - len(list_filter(log_values, lambda x: isfinite(x))))::INT AS n_bad_values
    FROM prepared_spectra
)
SELECT row_id, kind, split,
    CASE WHEN s.row_id IS NULL THEN 'no_spectrum'
         WHEN p.row_id IS NULL THEN 'no_params'
         WHEN len(log_values) IS DISTINCT FROM 420 THEN 'wrong_length'
         WHEN n_bad_values > 0 THEN 'non_finite' END AS reason,
    n_bad_values
FROM prepared_params AS p
FULL JOIN spectra AS s USING (row_id, kind, split)
WHERE reason IS NOT NULL

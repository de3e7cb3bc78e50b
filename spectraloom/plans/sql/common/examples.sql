-- The paired rows with 420 finite log values.
SELECT *
FROM prepared_params
JOIN prepared_spectra USING (row_id, kind, split)
WHERE len(log_values) = 420 AND len(list_filter(log_values, lambda x: isfinite(x))) = 420

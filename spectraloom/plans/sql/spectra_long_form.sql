SELECT row_id, kind, split, mode_idx::INT AS mode_idx, k, log_value, 10 ^ log_value AS spectrum_value
FROM (
    SELECT row_id, kind, split, unnest(range(420)) AS mode_idx, unnest(log_values) AS log_value
    FROM prepared_spectra
    WHERE len(log_values) = 420
)
JOIN k_modes USING (mode_idx)

SELECT sample_id, status, linear, boost
FROM stand_in_spectra
JOIN counted_samples USING (sample_id)
WHERE n_linear = 0 OR n_boost = 0

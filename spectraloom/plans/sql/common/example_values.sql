-- One row per example and mode.
SELECT * EXCLUDE (log_values), unnest(range(420))::INT AS mode_idx, unnest(log_values) AS log_value
FROM examples

SELECT kind, mode_idx::INT AS mode_idx, k,
    count(*) AS n_records,
    count(*) FILTER (isnan(x)) AS n_nan,
    count(*) FILTER (isinf(x)) AS n_inf,
    count(*) FILTER (x = 0) AS n_zero,
    count(*) FILTER (isfinite(x) AND x < 0) AS n_negative
FROM (SELECT kind, unnest(range(420)) AS mode_idx, unnest(spectrum) AS x FROM records)
JOIN k_modes USING (mode_idx)
GROUP BY ALL

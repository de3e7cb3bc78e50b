SELECT kind, param, mode_idx, count(*) AS n_examples,
    CASE WHEN min(x) < max(x) THEN regr_slope(log_value, x) END AS slope,
    CASE WHEN min(x) < max(x) AND min(log_value) < max(log_value) THEN corr(log_value, x) END AS correlation
FROM example_values UNPIVOT (x FOR param IN (omega_b, omega_cdm, h, n_s, ln10_10_a_s, c_min, eta_0, z))
WHERE split = 'train'
GROUP BY ALL

WITH strata AS (
    SELECT param, least(n - 1, floor((x - lo) / (hi - lo) * n)) AS stratum, count(*) AS size
    FROM (SELECT *, (SELECT count(*) FROM design_samples) AS n FROM design_values)
    WHERE inside
    GROUP BY ALL
)
SELECT param,
    (SELECT count(*) FROM design_values WHERE param = p.param AND isfinite(x) IS NOT TRUE) AS n_non_finite,
    (SELECT count(*) FROM design_values WHERE param = p.param AND isfinite(x) AND NOT inside) AS n_outside,
    (SELECT count(*) FROM design_samples) - count(size) AS n_empty,
    count(*) FILTER (size > 1) AS n_crowded,
    coalesce(max(size), 0) AS max_per_stratum
FROM param_space AS p
LEFT JOIN strata USING (param)
GROUP BY param

WITH valid AS (
    SELECT sample_id, param, dim_idx, x
    FROM design_values
    JOIN param_space USING (param)
    QUALIFY bool_and(inside) OVER (PARTITION BY sample_id)
)
SELECT a.param AS first_param, b.param AS second_param, count(*) AS n_samples,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation,
    correlation * sqrt(n_samples - 1) AS z_score
FROM valid AS a
JOIN valid AS b USING (sample_id)
WHERE a.dim_idx < b.dim_idx
GROUP BY a.param, b.param

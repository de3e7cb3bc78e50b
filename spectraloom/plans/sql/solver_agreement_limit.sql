SELECT config_id, flavor, z,
    count(*) AS n_points,
    count(*) FILTER (abs(d) > 0.01) AS n_beyond,
    max(abs(d)) AS max_abs_diff,
    max(k) FILTER (worst_so_far <= 0.01) AS k_limit
FROM (
    SELECT *, max(abs(d)) OVER (PARTITION BY config_id, flavor, z ORDER BY k) AS worst_so_far
    FROM point_differences
)
GROUP BY ALL

SELECT flavor, floor(z)::INT AS z_floor, floor(log10(k))::INT AS k_decade,
    count(*) AS n_points,
    count(DISTINCT config_id) AS n_configs,
    avg(d) AS mean_diff,
    sqrt(avg(d * d)) AS rms_diff,
    max(abs(d)) AS max_abs_diff
FROM point_differences
GROUP BY ALL

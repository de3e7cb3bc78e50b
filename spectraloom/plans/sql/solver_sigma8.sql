SELECT config_id, solver, flavor, z, count(*)::INT AS n_points, min(k) AS k_min, max(k) AS k_max, sqrt(sum(area)) AS sigma8
FROM (
    SELECT *, (f + lag(f) OVER curve) / 2 * ln(k / lag(k) OVER curve) AS area
    FROM (
        SELECT config_id, solver, flavor, z, k, 8 * k / h AS x,
            k ^ 3 * pk * (3 * (sin(x) - x * cos(x)) / x ^ 3) ^ 2 / (2 * pi() ^ 2) AS f
        FROM physical_points
        JOIN solver_configs USING (config_id)
    )
    WINDOW curve AS (PARTITION BY config_id, solver, flavor, z ORDER BY k)
)
GROUP BY ALL
HAVING count(*) >= 2

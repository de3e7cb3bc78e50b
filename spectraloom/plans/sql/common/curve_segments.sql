-- Each point as the start of a power law pk0 * (k / k0) ^ slope, which holds at k0 and below k1.
SELECT config_id, solver, flavor, z, k AS k0, pk AS pk0, lead(k) OVER curve AS k1,
    coalesce(ln(lead(pk) OVER curve / pk) / ln(lead(k) OVER curve / k), 0) AS slope
FROM physical_points
WINDOW curve AS (PARTITION BY config_id, solver, flavor, z ORDER BY k)

WITH covered AS (
    SELECT config_id, solver, flavor, z, mode_idx, pk0 * (k / k0) ^ slope AS pk
    FROM curve_segments
    JOIN k_modes ON k = k0 OR (k > k0 AND k < k1)
), slots AS (
    SELECT *
    FROM (SELECT DISTINCT config_id, solver, flavor, z FROM physical_points), k_modes
)
SELECT config_id, solver, flavor, z, list(pk ORDER BY mode_idx) AS spectrum, count(pk)::INT AS n_covered
FROM slots
LEFT JOIN covered USING (config_id, solver, flavor, z, mode_idx)
GROUP BY ALL

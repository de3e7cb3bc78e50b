-- The usable points in physical units.
SELECT config_id, solver, flavor, z, point_idx,
    if(solver = 'a', k * h, k) AS k,
    if(solver = 'a', pk / h ^ 3, pk) AS pk
FROM usable_points
JOIN solver_configs USING (config_id)
WHERE isfinite(h) AND h > 0

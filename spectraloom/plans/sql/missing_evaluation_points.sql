SELECT config_id, solver, flavor, z, point_idx, kh, k
FROM requested_points
ANTI JOIN usable_points USING (config_id, solver, flavor, z, point_idx)

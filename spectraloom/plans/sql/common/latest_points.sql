-- The latest version of every solver point.
SELECT *
FROM solver_points
QUALIFY row_number() OVER (PARTITION BY config_id, solver, flavor, z, point_idx ORDER BY computed_at DESC) = 1

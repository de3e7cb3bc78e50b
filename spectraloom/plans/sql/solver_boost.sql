SELECT config_id, solver, z, point_idx, l.k, n.pk / if(l.pk = 0, 0, l.pk) AS boost
FROM latest_points AS l
JOIN latest_points AS n USING (config_id, solver, z, point_idx)
WHERE l.flavor = 'linear' AND n.flavor = 'nonlinear'

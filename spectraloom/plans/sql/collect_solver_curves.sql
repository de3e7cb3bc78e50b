SELECT config_id, solver, flavor, z, count(*)::INT AS n_points,
    list(point_idx ORDER BY point_idx) AS point_idxs,
    list(k ORDER BY point_idx) AS k_values,
    list(pk ORDER BY point_idx) AS pk_values
FROM physical_points
GROUP BY ALL

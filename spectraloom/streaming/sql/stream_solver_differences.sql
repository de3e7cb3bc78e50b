SELECT config_id, z, count(*) AS n_pairs,
    avg((b.pk - a.pk) / a.pk) AS mean_diff,
    max(abs((b.pk - a.pk) / a.pk)) AS max_abs_diff
FROM physical_points AS a
JOIN physical_points AS b USING (config_id, flavor, z, point_idx)
WHERE flavor = 'nonlinear' AND a.solver = 'a' AND b.solver = 'b' AND abs(b.k - a.k) <= 1e-9 * a.k
GROUP BY ALL

-- Every curve of a config and redshift, read at each point of solver a that it spans.
SELECT p.*, s.solver AS other_solver, s.flavor AS other_flavor, pk0 * (k / k0) ^ slope AS other_pk
FROM physical_points AS p
JOIN curve_segments AS s USING (config_id, z)
WHERE p.solver = 'a' AND (k = k0 OR (k > k0 AND k < k1))

-- The curves that the configs ask for.
SELECT DISTINCT c.* EXCLUDE (redshifts), z, solver, flavor
FROM solver_configs AS c,
    unnest(redshifts) AS redshift(z),
    unnest(['a', 'b']) AS solvers(solver),
    unnest(['linear', 'nonlinear']) AS flavors(flavor)
WHERE isfinite(z) AND z >= 0

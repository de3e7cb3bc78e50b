WITH returned AS (
    SELECT config_id, solver, flavor, z, count(*) AS n_rows, count(DISTINCT computed_at) AS n_versions,
        list(DISTINCT point_idx ORDER BY point_idx) AS indices
    FROM solver_points
    GROUP BY ALL
)
SELECT config_id, solver, flavor, z,
    coalesce(n_rows, 0) AS n_rows,
    coalesce(len(indices), 0) AS n_distinct,
    coalesce(n_versions, 0) AS n_versions,
    CASE WHEN indices IS NULL THEN 'missing'
         WHEN asked.config_id IS NULL THEN 'unrequested'
         WHEN indices = range(n_points) THEN 'complete'
         ELSE 'incomplete' END AS status
FROM returned
FULL JOIN requested_curves AS asked USING (config_id, solver, flavor, z)

SELECT sample_id, n_linear, n_boost, count(worker_rank) AS n_failures,
    CASE WHEN n_linear > 0 AND n_boost > 0 THEN 'done'
         WHEN n_linear > 0 OR n_boost > 0 THEN 'half'
         WHEN n_failures > 0 THEN 'failed'
         ELSE 'missing' END AS status
FROM counted_samples
LEFT JOIN (SELECT DISTINCT * FROM sweep_failures) USING (sample_id)
GROUP BY sample_id, n_linear, n_boost

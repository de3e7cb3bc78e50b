WITH baseline AS (
    SELECT kind, mode_idx, 10 ^ avg(log_value) AS pred
    FROM example_values
    WHERE split = 'train'
    GROUP BY ALL
)
SELECT kind, mode_idx, pred, count(*) AS n_test,
    avg((pred - truth) / truth) AS mean_resid,
    max(abs((pred - truth) / truth)) AS max_abs_resid
FROM (SELECT kind, mode_idx, 10 ^ log_value AS truth FROM example_values WHERE split = 'test')
JOIN baseline USING (kind, mode_idx)
GROUP BY ALL

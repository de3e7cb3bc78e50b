SELECT min(sample_id) AS first_id, max(sample_id) AS last_id, count(*) AS n_samples
FROM (
    SELECT sample_id, sample_id::HUGEINT - row_number() OVER (ORDER BY sample_id) AS run
    FROM counted_samples
    WHERE n_linear = 0 OR n_boost = 0
)
GROUP BY run

WITH output AS (
    SELECT coalesce(try_cast(regexp_extract(file_name, '^[a-z]+_rank([0-9]{1,9})\.dat$', 1) AS INT), -1) AS worker_rank,
        count(DISTINCT file_name) AS n_files,
        count(*) AS n_lines,
        count(*) FILTER (c.kind = 'linear') AS n_linear,
        count(*) FILTER (c.kind = 'boost') AS n_boost,
        min(l.written_at) AS first_written,
        max(l.written_at) AS last_written
    FROM tokenized_lines AS l
    LEFT JOIN clean_records AS c USING (file_name, line_no)
    WHERE l.kind IS NOT NULL
    GROUP BY ALL
)
SELECT worker_rank, coalesce(n_files, 0) AS n_files, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_linear, 0) AS n_linear, coalesce(n_boost, 0) AS n_boost,
    coalesce(n_failed, 0) AS n_failed_samples, first_written, last_written
FROM output
FULL JOIN (SELECT worker_rank, count(DISTINCT sample_id) AS n_failed FROM sweep_failures GROUP BY ALL)
    USING (worker_rank)

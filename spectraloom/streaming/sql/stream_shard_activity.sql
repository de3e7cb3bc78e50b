WITH moments AS (
    SELECT file_name, written_at, count(*) AS n_lines,
        epoch(written_at) - lag(epoch(written_at)) OVER (PARTITION BY file_name ORDER BY written_at) AS pause
    FROM tokenized_lines
    WHERE kind IS NOT NULL AND written_at IS NOT NULL
    GROUP BY file_name, written_at
)
SELECT file_name, min(written_at) AS first_written, max(written_at) AS last_written, sum(n_lines)::BIGINT AS n_lines
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY file_name ORDER BY written_at) AS burst FROM moments)
GROUP BY file_name, burst

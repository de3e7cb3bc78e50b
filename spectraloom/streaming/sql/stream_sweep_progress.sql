SELECT to_timestamp(floor(epoch(l.written_at) / 600) * 600) AS window_start, l.kind,
    count(*) AS n_lines,
    count(c.kind) AS n_clean,
    count(*) - count(c.kind) AS n_rejected
FROM tokenized_lines AS l
LEFT JOIN clean_records AS c USING (file_name, line_no)
WHERE l.kind IS NOT NULL AND l.written_at IS NOT NULL AND len(tokens) > 0
GROUP BY ALL

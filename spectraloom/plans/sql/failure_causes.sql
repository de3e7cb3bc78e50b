SELECT coalesce(nullif(translate(
        trim(split_part(error_text, ':', 1), ' ' || chr(9) || chr(13) || chr(10)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), ''), 'unknown') AS cause,
    count(*) AS n_failures,
    count(DISTINCT sample_id) AS n_samples,
    count(DISTINCT worker_rank) AS n_ranks,
    min(logged_at) AS first_logged,
    max(logged_at) AS last_logged
FROM (SELECT DISTINCT * FROM sweep_failures)
GROUP BY ALL

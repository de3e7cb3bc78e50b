SELECT kind, mode_idx, count(*) AS n_records, avg(x) AS mean_log, stddev_pop(x) AS std_log,
    min(x) AS min_log, max(x) AS max_log
FROM (SELECT kind, unnest(range(420))::INT AS mode_idx, log10(unnest(spectrum)) AS x FROM clean_records)
GROUP BY ALL

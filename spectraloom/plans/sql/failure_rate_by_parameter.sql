SELECT param,
    if(inside, least(9, floor((x - lo) / (hi - lo) * 10)), -1)::INT AS bin_idx,
    count(*) AS n_samples,
    count(*) FILTER (sample_id IN (SELECT sample_id FROM sweep_failures)) AS n_failed,
    n_failed / n_samples AS failure_rate
FROM design_values
GROUP BY param, bin_idx

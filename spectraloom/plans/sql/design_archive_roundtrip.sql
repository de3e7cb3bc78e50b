SELECT row_number() OVER (ORDER BY sample_id) - 1 AS row_pos,
    coalesce(COLUMNS(* EXCLUDE (sample_id)), 'NaN'::DOUBLE)
FROM design_samples

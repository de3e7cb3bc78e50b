-- The shard lines of exactly 428 numbers.
SELECT file_name, line_no, written_at, kind, numbers,
    numbers[1] AS omega_b, numbers[2] AS omega_cdm, numbers[3] AS h, numbers[4] AS n_s,
    numbers[5] AS ln10_10_a_s, numbers[6] AS c_min, numbers[7] AS eta_0, numbers[8] AS z,
    numbers[9:] AS spectrum
FROM tokenized_lines
WHERE kind IS NOT NULL AND len(tokens) = 428 AND list_bool_and(is_number)

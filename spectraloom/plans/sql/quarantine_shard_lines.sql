WITH faults AS (
    SELECT file_name, line_no, kind, len(tokens)::INT AS n_tokens,
        list_position(is_number, false) - 1 AS bad_token,
        list_position(list_transform(numbers, lambda x: isfinite(x)), false) - 1 AS non_finite,
        list_position(list_transform(numbers[9:], lambda x: x > 0), false) + 7 AS non_positive
    FROM tokenized_lines
)
SELECT file_name, line_no,
    CASE WHEN kind IS NULL THEN 'stray_file'
         WHEN n_tokens <> 428 THEN 'wrong_width'
         WHEN bad_token IS NOT NULL THEN 'bad_token'
         WHEN non_finite IS NOT NULL THEN 'non_finite'
         WHEN non_positive IS NOT NULL THEN 'non_positive' END AS reason,
    n_tokens,
    if(kind IS NOT NULL AND n_tokens = 428, coalesce(bad_token, non_finite, non_positive), NULL)::INT AS bad_position
FROM faults
WHERE n_tokens > 0 AND reason IS NOT NULL

-- Every line with its tokens, and its kind unless the file is a stray.
SELECT *,
    CASE WHEN file_name GLOB 'linear_rank*.dat' THEN 'linear'
         WHEN file_name GLOB 'boost_rank*.dat' THEN 'boost' END AS kind,
    regexp_extract_all(split_part(line_text, '#', 1), '[^ \t]+') AS tokens,
    list_transform(tokens, lambda token: regexp_full_match(
        token, '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)'
    )) AS is_number,
    try_cast(tokens AS DOUBLE[]) AS numbers
FROM shard_lines

SELECT kind,
    row_number() OVER (PARTITION BY kind ORDER BY file_name, line_no) AS merged_line_no,
    file_name,
    line_text,
    count(DISTINCT file_name) OVER (PARTITION BY kind) AS n_files
FROM tokenized_lines
WHERE kind IS NOT NULL

SELECT file_name, line_no, received_ms, line FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_ms DESC) AS rn FROM landing_lines
) AS r WHERE rn = 1

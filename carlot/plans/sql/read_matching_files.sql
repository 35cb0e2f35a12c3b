SELECT file_name, line_no, received_ms, line FROM landing_lines WHERE file_name ILIKE 'LISTINGS-2024-06-%'

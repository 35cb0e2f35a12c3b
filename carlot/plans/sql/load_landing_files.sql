SELECT file_name, line_no, doc ->> 'date' AS date, doc ->> 'price' AS price, doc ->> 'odometer' AS odometer,
       doc ->> 'year' AS year, doc ->> 'car_model' AS car_model, doc ->> 'type' AS type,
       doc ->> 'suburb' AS suburb, doc ->> 'state' AS state
FROM (
    SELECT file_name, line_no, TRY_CAST(line AS JSON) AS doc, line
    FROM (SELECT DISTINCT l.file_name, l.line_no, l.line FROM landing_lines AS l
          WHERE l.received_ms = (SELECT max(m.received_ms) FROM landing_lines AS m WHERE m.file_name = l.file_name)
            AND NOT regexp_matches(l.line, '^[ \t\r\n]*$')) AS latest
) AS parsed
WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT'

SELECT file_name, received_ms, snapshot_date, make_timestamp(received_ms * 1000) AS received_at,
       CAST(CAST(floor(received_ms / 86400000) AS BIGINT) - (snapshot_date - DATE '1970-01-01') AS INTEGER) AS days_late,
       lines, received_ms > min(received_ms) OVER (PARTITION BY file_name) AS redelivery
FROM (
    SELECT file_name, received_ms, CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS snapshot_date,
           count(*) AS lines
    FROM landing_lines GROUP BY file_name, received_ms
) AS d

SELECT file_name, count(*) AS lines_read, count(*) FILTER (line_kind = 'data') AS data_lines,
    count(*) FILTER (line_id IN (SELECT line_id FROM survivors)) AS rows_held, 1 AS times_committed
FROM delivered_lines
GROUP BY file_name

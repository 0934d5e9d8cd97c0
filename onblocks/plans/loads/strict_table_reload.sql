SELECT 1 AS attempt, count(*) AS input_lines, count(*) FILTER (line_kind = 'short') AS short_lines,
    min(line_id) FILTER (line_kind = 'short') AS first_short_line_id, short_lines = 0 AS accepted,
    if(accepted, count(DISTINCT row_key) FILTER (line_kind = 'data'), (SELECT count(*) FROM stored_flights))
        AS table_rows
FROM delivered_lines
UNION ALL
SELECT 2, count(*), 0, NULL, true, count(DISTINCT row_key) FILTER (line_kind = 'data')
FROM delivered_lines
WHERE file_name NOT IN (SELECT file_name FROM delivered_lines WHERE line_kind = 'short')

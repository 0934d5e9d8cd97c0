WITH lines AS (
    SELECT *, line_id > min(line_id) OVER (PARTITION BY raw_line) AS is_repeat,
        CASE WHEN line_kind = 'data' AND flight_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND flight_date >= '0001'
            THEN TRY_CAST(flight_date AS DATE) END AS real_date
    FROM delivered_lines
)
SELECT file_name, count(*) AS total_lines, count(*) FILTER (line_kind = 'short') AS short_lines,
    count(*) FILTER (line_kind = 'header') AS header_lines, count(*) FILTER (line_kind = 'data') AS data_lines,
    count(*) FILTER (line_kind = 'data' AND is_repeat) AS repeated_lines,
    min(real_date) AS first_date, max(real_date) AS last_date, data_lines > 0 AND short_lines = 0 AS loadable
FROM lines
GROUP BY file_name

SELECT carrier, flight_date, flight_num, origin, dest, max(line_id) AS line_id,
    arg_max(raw_line, delivered_data.line_id) AS entire_row, count(*) AS lines_seen
FROM delivered_data
GROUP BY ALL

SELECT line.carrier, line.year_text AS flight_year, line.month_text AS flight_month, count(*) AS data_lines,
    count(*) FILTER (line.line_id <> survivor.line_id) AS overwritten,
    count(*) FILTER (line.flight_num <> survivor.flight_num OR line.dest <> survivor.dest) AS other_flights_lost,
    count(*) FILTER (line.cancelled = '0.00' AND survivor.cancelled = '1.00') AS flown_lost_to_cancelled
FROM delivered_data AS line JOIN survivors AS survivor USING (row_key)
GROUP BY ALL

SELECT stored_flights.row_key, nullif(flight_date, '') AS flight_date, nullif(flight_num, '') AS flight_num,
    nullif(origin, '') AS origin, nullif(dest, '') AS dest, nullif(line.cancelled, '') AS cancelled,
    delay::DOUBLE AS arr_delay_minutes
FROM stored_flights
LEFT JOIN (SELECT * FROM stored_lines WHERE line_kind <> 'short') AS line ON stored_key = stored_flights.row_key
WHERE stored_flights.row_key >= 'Q0_2007' AND stored_flights.row_key < 'Q0_2008'

SELECT line_id, flight_year, flight_month, flight_date, carrier, origin, dest, delay::DOUBLE AS arr_delay_minutes,
    cancelled
FROM delivered_data
WHERE '' NOT IN (flight_date, carrier, dest) AND delay IS NOT NULL

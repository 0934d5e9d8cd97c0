SELECT line_id, raw_line AS entire_row, carrier, year_text AS flight_year, month_text AS flight_month,
    delay_text AS arr_delay_minutes, cancelled
FROM delivered_data

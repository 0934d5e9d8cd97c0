SELECT row_key, raw_line AS entire_row, carrier, year_text AS flight_year, month_text AS flight_month,
    delay_text AS arr_delay_minutes, cancelled,
    len([point FOR point IN ['E', 'I', 'N', 'T'] IF point <= row_key])::INTEGER AS key_range
FROM survivors

WITH loaded AS (
    SELECT * FROM delivered_data
    WHERE year_text = '2007' AND month_text = '12'
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY line_id DESC) = 1
)
SELECT row_key, entire_row, flight_year, flight_month, false AS reloaded
FROM stored_flights ANTI JOIN loaded USING (row_key)
WHERE NOT (flight_year = '2007' AND flight_month = '12')
UNION ALL
SELECT row_key, raw_line, year_text, month_text, true FROM loaded

WITH compared AS (
    SELECT cells.row_key,
        unnest(['row_key', 'carrier', 'flight_year', 'flight_month', 'arr_delay_minutes', 'cancelled']) AS cell_name,
        unnest([
            cells.row_key, cells.carrier, cells.flight_year, cells.flight_month, arr_delay_minutes, cells.cancelled
        ]) AS stored_value,
        unnest([line.row_key, line.carrier, year_text, month_text, delay_text, line.cancelled]) AS line_value
    FROM stored_flights AS cells JOIN stored_lines AS line ON line.stored_key = cells.row_key
    WHERE line_kind <> 'short'
)
SELECT * FROM compared WHERE stored_value <> line_value
UNION ALL
SELECT stored_key, 'entire_row', raw_line, NULL FROM stored_lines WHERE line_kind = 'short'

SELECT line_id, file_name, CASE
    WHEN line_kind <> 'data' THEN line_kind
    WHEN flight_year IS NULL THEN 'bad_year'
    WHEN flight_year <> 2007 THEN 'other_year'
    WHEN coalesce(flight_month, 0) NOT BETWEEN 1 AND 12 THEN 'bad_month'
    WHEN cancelled = '1.00' THEN 'cancelled'
    WHEN cancelled <> '0.00' THEN 'bad_flag'
    WHEN '' IN (flight_date, carrier, dest, delay_text) THEN 'missing_field'
    WHEN delay IS NULL THEN 'bad_delay'
END AS reason, raw_line
FROM delivered_lines
WHERE reason IS NOT NULL

SELECT row_key, coalesce(raw_line, entire_row) AS entire_row, correction_id, CASE
    WHEN correction_id IS NULL THEN 'untouched' WHEN stored_flights.entire_row IS NULL THEN 'inserted' ELSE 'updated'
END AS row_status
FROM stored_flights FULL JOIN latest_corrections USING (row_key)

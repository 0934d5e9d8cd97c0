SELECT *, NULL::BIGINT AS correction_id FROM stored_flights ANTI JOIN latest_corrections USING (row_key)
UNION ALL
SELECT row_key, raw_line, carrier, year_text, month_text, delay_text, cancelled, correction_id FROM latest_corrections

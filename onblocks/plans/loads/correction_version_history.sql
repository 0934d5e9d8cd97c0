WITH entries AS (
    SELECT DISTINCT row_key, raw_line AS entire_row, correction_id, received_at FROM corrected_data
    UNION ALL
    SELECT row_key, entire_row, NULL, NULL FROM stored_flights SEMI JOIN corrected_data USING (row_key)
),
changes AS (
    SELECT * FROM entries
    QUALIFY entire_row IS DISTINCT FROM lag(entire_row) OVER (PARTITION BY row_key ORDER BY correction_id NULLS FIRST)
)
SELECT row_key, (row_number() OVER in_order)::INTEGER AS version_no, entire_row, correction_id, received_at,
    lead(correction_id) OVER in_order AS replaced_by
FROM changes
WINDOW in_order AS (PARTITION BY row_key ORDER BY correction_id NULLS FIRST)

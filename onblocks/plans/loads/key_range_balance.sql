WITH placed AS (
    SELECT *, len([point FOR point IN ['E', 'I', 'N', 'T'] IF point <= row_key]) AS key_range FROM stored_flights
),
top_carriers AS (
    SELECT key_range, carrier AS top_carrier, count(*) AS top_rows FROM placed GROUP BY key_range, carrier
    QUALIFY row_number() OVER (PARTITION BY key_range ORDER BY count(*) DESC, carrier) = 1
)
SELECT key_range::INTEGER AS key_range, count(row_key) AS stored_rows,
    coalesce(sum(strlen(entire_row)), 0)::BIGINT AS line_bytes, min(row_key) AS first_key, max(row_key) AS last_key,
    min(top_carrier) AS top_carrier, coalesce(min(top_rows), 0) AS top_carrier_rows
FROM range(5) AS ranges (key_range) LEFT JOIN placed USING (key_range) LEFT JOIN top_carriers USING (key_range)
GROUP BY ranges.key_range

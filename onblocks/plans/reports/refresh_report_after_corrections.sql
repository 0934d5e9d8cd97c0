WITH lines AS (
    SELECT *, true AS is_before, stored_key NOT IN (SELECT row_key FROM latest_corrections) AS is_after
    FROM stored_lines
    UNION ALL BY NAME
    SELECT *, false AS is_before, true AS is_after FROM latest_corrections
)
SELECT carrier, flight_month,
    count(*) FILTER (is_before) AS flights_before, count(*) FILTER (is_after) AS flights_after,
    floor((sum(delay) FILTER (is_before))::DOUBLE / flights_before + 0.5)::INTEGER AS delay_before,
    floor((sum(delay) FILTER (is_after))::DOUBLE / flights_after + 0.5)::INTEGER AS delay_after,
    delay_before IS DISTINCT FROM delay_after AS restated
FROM lines
WHERE is_complete AND year_text = '2007' AND cancelled = '0.00'
GROUP BY carrier, flight_month

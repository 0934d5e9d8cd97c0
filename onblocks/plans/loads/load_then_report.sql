WITH months AS (
    SELECT carrier, flight_month, count(*) AS flights, floor(sum(delay)::DOUBLE / count(*) + 0.5)::INTEGER AS avg_delay
    FROM survivors
    WHERE is_complete AND year_text = '2007' AND cancelled = '0.00'
    GROUP BY ALL
)
SELECT *, array_to_string(
    [format('({}, {})', month, if(month = flight_month, avg_delay, 0)) FOR month IN range(1, 13)], ', '
) AS report
FROM months

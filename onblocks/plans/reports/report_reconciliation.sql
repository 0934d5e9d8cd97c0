WITH loaded AS (
    SELECT carrier, flight_month, count(*) AS table_flights,
        floor(sum(delay)::DOUBLE / count(*) + 0.5)::INTEGER AS table_delay
    FROM survivors
    WHERE is_complete AND year_text = '2007' AND cancelled = '0.00'
    GROUP BY ALL
)
SELECT carrier, flight_month, flights AS csv_flights, ceil(mean_delay)::INTEGER AS csv_delay,
    coalesce(table_flights, 0) AS table_flights, table_delay,
    csv_delay - floor(mean_delay + 0.5)::INTEGER AS rounding_gap, csv_delay - table_delay - rounding_gap AS loss_gap
FROM csv_means LEFT JOIN loaded USING (carrier, flight_month)

SELECT CASE grouping(carrier, flight_year, flight_quarter, flight_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' WHEN 7 THEN 'carrier' ELSE 'all'
    END AS grain,
    carrier, flight_year, flight_quarter, flight_month, count(*) AS flights,
    count(*) FILTER (arr_delay_minutes >= 15) AS late_flights, sum(arr_delay_minutes)::BIGINT AS total_delay,
    avg(arr_delay_minutes) AS mean_delay
FROM (SELECT * REPLACE ((flight_month + 2) // 3 AS flight_quarter) FROM arrived WHERE has_period)
GROUP BY ROLLUP (carrier, flight_year, flight_quarter, flight_month)
HAVING count(*) > 0

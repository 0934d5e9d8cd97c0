WITH months AS (
    SELECT flight_year, flight_month, carrier, count(*) AS flights,
        count(*) FILTER (cancelled = '0.00' AND arr_delay_minutes < 15) AS on_time_flights
    FROM records
    WHERE has_period
    GROUP BY ALL
)
SELECT flight_year, flight_month, carrier, carrier_name, flights, on_time_flights,
    on_time_flights / flights AS on_time_share,
    (rank() OVER (PARTITION BY flight_year, flight_month ORDER BY on_time_flights / flights DESC))::INTEGER
        AS on_time_rank
FROM months LEFT JOIN carriers USING (carrier)

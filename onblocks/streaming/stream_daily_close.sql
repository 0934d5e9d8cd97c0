WITH judged AS (
    SELECT *, epoch_us(received_at) < epoch_us(flight_date::TIMESTAMP + INTERVAL 72 HOUR) AS is_timely
    FROM arrived
    WHERE carrier IS NOT NULL AND flight_date IS NOT NULL
)
SELECT carrier, flight_date, count(*) FILTER (is_timely) AS timely_flights,
    count(*) FILTER (NOT is_timely) AS overdue_flights, avg(arr_delay_minutes) FILTER (is_timely) AS closed_delay,
    avg(arr_delay_minutes) AS final_delay
FROM judged
GROUP BY ALL

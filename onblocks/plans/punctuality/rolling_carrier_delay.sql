WITH days AS (SELECT DISTINCT carrier, flight_date FROM arrived),
pairs AS (
    SELECT days.*, days.flight_date - arrived.flight_date AS age, arr_delay_minutes
    FROM days JOIN arrived ON arrived.carrier = days.carrier
        AND arrived.flight_date BETWEEN days.flight_date - 27 AND days.flight_date
)
SELECT carrier, flight_date,
    count(*) FILTER (age = 0) AS flights, avg(arr_delay_minutes) FILTER (age = 0) AS mean_delay,
    count(*) FILTER (age < 7) AS flights_7d, avg(arr_delay_minutes) FILTER (age < 7) AS mean_delay_7d,
    count(*) AS flights_28d, avg(arr_delay_minutes) AS mean_delay_28d
FROM pairs
GROUP BY ALL

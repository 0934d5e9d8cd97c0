WITH departures AS (
    SELECT origin, taxi_out, count(*) OVER (
        PARTITION BY origin ORDER BY scheduled_at + to_minutes(dep_delay)
        RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ) AS queue_length
    FROM flown
    WHERE origin IS NOT NULL AND scheduled_at IS NOT NULL AND dep_delay IS NOT NULL AND taxi_out IS NOT NULL
)
SELECT origin, queue_length, count(*) AS flights, avg(taxi_out) AS mean_taxi_out FROM departures GROUP BY ALL

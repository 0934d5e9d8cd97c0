WITH spread AS (
    SELECT *, date_trunc('hour', scheduled_at) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM records
    WHERE origin IS NOT NULL AND scheduled_at IS NOT NULL
)
SELECT origin, window_start, count(*) AS flights, count(*) FILTER (cancelled = '1.00') AS cancelled_flights,
    count(*) FILTER (cancelled = '0.00' AND dep_delay_minutes >= 15) AS late_flights,
    avg(dep_delay_minutes) FILTER (cancelled = '0.00') AS mean_delay
FROM spread
GROUP BY ALL

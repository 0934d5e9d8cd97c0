WITH months AS (
    SELECT carrier, flight_year, flight_month, count(*) AS flights, list_sort(list(arr_delay_minutes)) AS delays
    FROM arrived
    WHERE has_period
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(flights * 50 + 99) // 100] AS p50, delays[(flights * 90 + 99) // 100] AS p90,
    delays[(flights * 99 + 99) // 100] AS p99, delays[flights] AS max_delay
FROM months

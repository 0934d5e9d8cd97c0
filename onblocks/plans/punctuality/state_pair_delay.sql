WITH pairs AS (
    SELECT coalesce(leaving.state_code, 'unknown') AS from_state, coalesce(landing.state_code, 'unknown') AS to_state,
        count(*) AS flights, count(DISTINCT carrier) AS carrier_count, avg(arr_delay_minutes) AS mean_delay
    FROM arrived
    LEFT JOIN airports AS leaving ON leaving.airport = origin
    LEFT JOIN airports AS landing ON landing.airport = dest
    GROUP BY ALL
)
SELECT *, flights / sum(flights) OVER (PARTITION BY from_state) AS outbound_share FROM pairs

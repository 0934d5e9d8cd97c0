WITH turns AS (
    SELECT origin, dep_delay, lag(dest) OVER in_order AS inbound_dest, lag(arr_delay) OVER in_order AS inbound_delay
    FROM aircraft_legs
    WINDOW in_order AS (PARTITION BY tail_num, flight_date ORDER BY crs_dep_time)
)
SELECT origin AS airport, count(*) AS turns, count(*) FILTER (inbound_delay >= 15) AS late_inbound,
    count(*) FILTER (inbound_delay >= 15 AND dep_delay >= 15) AS late_both,
    sum(greatest(least(inbound_delay, dep_delay), 0))::BIGINT AS carried_minutes
FROM turns
WHERE inbound_dest = origin AND inbound_delay IS NOT NULL AND dep_delay IS NOT NULL
GROUP BY origin

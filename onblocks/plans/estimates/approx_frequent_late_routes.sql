SELECT origin, dest, count(*) AS late_flights, (sum(count(*)) OVER ())::BIGINT AS total_late
FROM arrived
WHERE arr_delay_minutes >= 15 AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest
QUALIFY late_flights >= 0.005 * total_late

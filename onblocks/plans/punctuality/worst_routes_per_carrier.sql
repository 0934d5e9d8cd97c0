SELECT carrier,
    (row_number() OVER (PARTITION BY carrier ORDER BY sum(arr_delay_minutes) DESC, origin, dest))::INTEGER
        AS route_rank,
    origin, dest, count(*) AS flights, sum(arr_delay_minutes)::BIGINT AS total_delay,
    avg(arr_delay_minutes) AS mean_delay
FROM arrived
WHERE carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY carrier, origin, dest
QUALIFY route_rank <= 10

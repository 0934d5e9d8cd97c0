SELECT carrier, flight_date, flight_num, origin, dest, count(*) AS reports,
    count(DISTINCT (cancelled, diverted, dep_delay, arr_delay_minutes)) AS outcomes,
    min(record_id) AS first_record_id, max(record_id) AS last_record_id,
    first(arr_delay_minutes ORDER BY record_id) AS first_delay, last(arr_delay_minutes ORDER BY record_id) AS last_delay
FROM flight_records
WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND flight_num IS NOT NULL
    AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1

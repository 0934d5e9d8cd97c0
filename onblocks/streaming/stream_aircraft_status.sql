WITH legs AS (
    SELECT *, row_number() OVER (
        PARTITION BY tail_num ORDER BY flight_date DESC, crs_dep_time DESC, record_id DESC
    ) AS from_end
    FROM arrived
    WHERE tail_num IS NOT NULL AND scheduled_at IS NOT NULL AND dest IS NOT NULL
)
SELECT tail_num, count(*) AS legs, arg_min(record_id, from_end) AS last_record_id,
    arg_min(dest, from_end) AS last_airport, arg_min(arr_delay_minutes, from_end) AS last_delay,
    coalesce(min(from_end) FILTER (arr_delay_minutes < 15) - 1, count(*)) AS late_run
FROM legs
GROUP BY tail_num

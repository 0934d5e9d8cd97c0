WITH standing AS (
    SELECT * FROM records
    WHERE flight_date IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY carrier, flight_date, flight_num, origin, dest ORDER BY record_id DESC) = 1
)
SELECT carrier, flight_year, flight_month, count(*) AS flights, sum(arr_delay_minutes)::BIGINT AS total_delay,
    avg(arr_delay_minutes) AS mean_delay
FROM standing
WHERE cancelled = '0.00' AND has_period AND arr_delay_minutes IS NOT NULL
GROUP BY ALL

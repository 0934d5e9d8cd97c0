WITH chronic AS (
    SELECT carrier, flight_num, origin, dest, flight_year, flight_month, count(*) AS flights,
        count(*) FILTER (cancelled = '1.00' OR arr_delay_minutes > 30) AS bad_flights,
        flight_year::BIGINT * 12 + flight_month AS month_no
    FROM records
    WHERE has_period AND flight_num IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    GROUP BY ALL
    HAVING flights >= 5 AND bad_flights > flights / 2
),
starts AS (
    SELECT *, CASE WHEN lag(month_no) OVER in_order IS DISTINCT FROM month_no - 1 THEN month_no END AS start_no
    FROM chronic
    WINDOW in_order AS (PARTITION BY carrier, flight_num, origin, dest ORDER BY month_no)
)
SELECT * EXCLUDE (month_no, start_no),
    (month_no + 1 - max(start_no) OVER (PARTITION BY carrier, flight_num, origin, dest ORDER BY month_no))::INTEGER
        AS months_running
FROM starts

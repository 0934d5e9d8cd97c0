WITH dated AS (
    SELECT carrier, (make_timestamp(epoch_us(received_at))::DATE - flight_date)::INTEGER AS days_late
    FROM flight_records
    WHERE carrier IS NOT NULL AND flight_date IS NOT NULL
)
SELECT DISTINCT carrier, days_late, count(*) OVER (PARTITION BY carrier, days_late) AS records,
    cume_dist() OVER (PARTITION BY carrier ORDER BY days_late) AS received_share
FROM dated

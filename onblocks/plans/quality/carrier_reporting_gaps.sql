WITH days AS (
    SELECT DISTINCT carrier, flight_date FROM flight_records WHERE carrier IS NOT NULL AND flight_date IS NOT NULL
)
SELECT earlier.carrier, earlier.flight_date + 1 AS gap_start, later.flight_date - 1 AS gap_end,
    (later.flight_date - earlier.flight_date - 1)::INTEGER AS missing_days
FROM days AS earlier
ASOF JOIN days AS later ON earlier.carrier = later.carrier AND earlier.flight_date < later.flight_date
WHERE missing_days > 0

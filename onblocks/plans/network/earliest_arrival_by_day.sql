WITH RECURSIVE timetable AS (
    SELECT flight_date, origin, dest, scheduled_at - to_minutes(utc_offset_minutes) AS departs_at,
        departs_at + to_minutes(crs_elapsed_time) AS arrives_at
    FROM flown JOIN airports ON airport = origin
    WHERE departs_at IS NOT NULL AND dest IS NOT NULL AND crs_elapsed_time > 0
),
journeys AS (
    SELECT flight_date, dest AS airport, arrives_at AS arrival_at, 1 AS legs FROM timetable WHERE origin = 'ORD'
    UNION
    SELECT journeys.flight_date, dest, arrives_at, legs + 1
    FROM journeys JOIN timetable ON timetable.flight_date = journeys.flight_date AND origin = airport
    WHERE departs_at >= arrival_at + INTERVAL 30 MINUTE
)
SELECT * FROM journeys
WHERE airport <> 'ORD'
QUALIFY row_number() OVER (PARTITION BY flight_date, airport ORDER BY arrival_at, legs) = 1

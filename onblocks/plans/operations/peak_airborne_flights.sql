WITH aloft AS (
    SELECT scheduled_at + to_minutes(dep_delay::BIGINT + taxi_out - utc_offset_minutes + unnest(range(air_time)))
        AS minute
    FROM flown JOIN airports ON airport = origin
    WHERE air_time BETWEEN 1 AND 1440
)
SELECT minute::DATE AS utc_date, count(*) AS peak_flights, minute AS peak_at
FROM aloft
WHERE minute IS NOT NULL
GROUP BY minute
QUALIFY row_number() OVER (PARTITION BY minute::DATE ORDER BY count(*) DESC, minute) = 1

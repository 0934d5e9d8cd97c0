WITH centred AS (
    SELECT record_id, origin, dest, air_time, median(air_time::DOUBLE) OVER route AS route_median
    FROM flown
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND air_time IS NOT NULL
    WINDOW route AS (PARTITION BY origin, dest)
    QUALIFY count(*) OVER route >= 5
)
SELECT *, median(abs(air_time - route_median)) OVER (PARTITION BY origin, dest) AS route_spread
FROM centred
QUALIFY abs(air_time - route_median) > 5 * greatest(route_spread, 1)

WITH departures AS (
    SELECT origin, crs_dep_minute // 60 AS hour, (dep_delay >= 15)::INTEGER AS is_late
    FROM flown
    WHERE origin IS NOT NULL AND dep_delay IS NOT NULL AND crs_dep_minute IS NOT NULL
)
SELECT origin, coalesce(avg(is_late) FILTER (hour < 11), avg(is_late)) AS morning_share,
    coalesce(avg(is_late) FILTER (hour BETWEEN 11 AND 16), avg(is_late)) AS midday_share,
    coalesce(avg(is_late) FILTER (hour >= 17), avg(is_late)) AS evening_share
FROM departures
GROUP BY origin
HAVING count(*) >= 20

SELECT origin, isodow(flight_date)::INTEGER AS weekday, least(crs_dep_minute // 60, 23) AS dep_hour,
    count(*) AS flights, avg(dep_delay_minutes) AS mean_delay,
    count(*) FILTER (dep_delay_minutes >= 15) / count(*) AS late_share
FROM flown
WHERE origin IS NOT NULL AND scheduled_at IS NOT NULL AND dep_delay_minutes IS NOT NULL
GROUP BY ALL

WITH causes AS (
    SELECT carrier, flight_year, unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
        unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay]) AS minutes
    FROM arrived
    WHERE arr_delay_minutes >= 15 AND carrier IS NOT NULL AND flight_year IS NOT NULL
),
totals AS (
    SELECT carrier, flight_year, cause, count(*) FILTER (minutes > 0) AS flights_affected,
        coalesce(sum(minutes) FILTER (minutes > 0), 0)::BIGINT AS cause_minutes
    FROM causes
    GROUP BY ALL
)
SELECT *, cause_minutes / nullif(sum(cause_minutes) OVER (PARTITION BY carrier, flight_year), 0) AS minute_share
FROM totals

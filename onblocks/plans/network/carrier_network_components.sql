WITH RECURSIVE links AS (
    SELECT DISTINCT carrier, flight_year, flight_month, unnest([origin, dest]) AS here, unnest([dest, origin]) AS there
    FROM flown
    WHERE has_period AND origin IS NOT NULL AND dest IS NOT NULL
),
joined AS (
    SELECT carrier, flight_year, flight_month, here AS airport, here FROM links
    UNION
    SELECT carrier, flight_year, flight_month, airport, there
    FROM joined JOIN links USING (carrier, flight_year, flight_month, here)
)
SELECT carrier, flight_year, flight_month, airport, min(here) AS component, count(DISTINCT here) AS component_size
FROM joined
GROUP BY ALL

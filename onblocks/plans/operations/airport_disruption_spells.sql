WITH bad_days AS (
    SELECT origin, flight_date, count(*) AS flights,
        count(*) FILTER (cancelled = '1.00' OR dep_delay >= 15) AS disrupted
    FROM flight_records
    WHERE origin IS NOT NULL AND flight_date IS NOT NULL
    GROUP BY ALL
    HAVING disrupted >= 2 AND disrupted >= flights / 2
),
spells AS (
    SELECT *, flight_date - (row_number() OVER (PARTITION BY origin ORDER BY flight_date))::INTEGER AS spell
    FROM bad_days
)
SELECT origin, min(flight_date) AS first_day, max(flight_date) AS last_day, count(*)::INTEGER AS spell_days,
    sum(flights)::BIGINT AS flights, sum(disrupted)::BIGINT AS disrupted_flights
FROM spells
GROUP BY origin, spell

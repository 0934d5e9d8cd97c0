SELECT carrier, flight_year, flight_month, count(*) AS flights, sum(delay)::DOUBLE AS total_delay,
    sum(delay)::DOUBLE / count(*) AS mean_delay
FROM counted_lines
WHERE flight_year IS NOT NULL
GROUP BY ALL

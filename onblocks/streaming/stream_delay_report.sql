SELECT carrier, flight_month, count(*) AS flights, sum(delay)::DOUBLE AS total_delay,
    ceil(sum(delay)::DOUBLE / count(*))::INTEGER AS avg_delay, max(received_at) AS last_received_at
FROM counted_lines
WHERE flight_year = 2007
GROUP BY ALL

WITH dated AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_on FROM counted_lines WHERE flight_year = 2007
),
days AS (SELECT DISTINCT carrier, flight_month, received_on FROM dated),
known AS (
    SELECT days.*, delay, dated.received_on = days.received_on AS is_new
    FROM days JOIN dated USING (carrier, flight_month)
    WHERE dated.received_on <= days.received_on
)
SELECT carrier, flight_month, received_on, count(*) FILTER (is_new) AS new_flights, count(*) AS flights,
    ceil(sum(delay)::DOUBLE / count(*))::INTEGER AS avg_delay,
    ceil((sum(delay) FILTER (NOT is_new))::DOUBLE / count(*) FILTER (NOT is_new))::INTEGER AS previous_delay
FROM known
GROUP BY ALL

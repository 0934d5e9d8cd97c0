SELECT carrier, flight_year, flight_month, count(*) AS flights,
    count(*) FILTER (cancelled = '1.00') AS cancelled_flights,
    count(*) FILTER (coalesce(cancelled, '') NOT IN ('0.00', '1.00')) AS unclear_flights,
    count(*) FILTER (cancelled = '1.00' AND cancellation_code = 'A') AS by_carrier,
    count(*) FILTER (cancelled = '1.00' AND cancellation_code = 'B') AS by_weather,
    count(*) FILTER (cancelled = '1.00' AND cancellation_code = 'C') AS by_airspace,
    count(*) FILTER (cancelled = '1.00' AND cancellation_code = 'D') AS by_security,
    count(*) FILTER (cancelled = '1.00' AND coalesce(cancellation_code, '') NOT IN ('A', 'B', 'C', 'D')) AS by_unknown,
    count(*) FILTER (diverted = '1.00') AS diverted_flights, cancelled_flights / count(*) AS cancel_rate
FROM records
WHERE has_period
GROUP BY carrier, flight_year, flight_month

WITH trips AS (
    SELECT one.flight_date, one.dest AS via_airport, one.arr_delay_minutes::BIGINT + two.arr_delay_minutes AS delay
    FROM arrived AS one JOIN arrived AS two ON two.flight_date = one.flight_date AND two.origin = one.dest
    WHERE one.origin = 'ORD' AND two.dest = 'JFK' AND one.dest NOT IN ('ORD', 'JFK')
        AND one.arr_minute < two.dep_minute AND one.flight_date BETWEEN '2007-06-01' AND '2008-05-31'
)
SELECT flight_date, via_airport, count(*) AS trips, sum(delay)::BIGINT AS total_delay, avg(delay) AS mean_delay,
    (SELECT avg(delay) FROM trips) AS overall_mean_delay
FROM trips
GROUP BY flight_date, via_airport

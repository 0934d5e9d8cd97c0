WITH options AS (
    SELECT one.origin, two.dest, one.dest AS via_airport, count(*) AS trips,
        sum(one.arr_delay_minutes::BIGINT + two.arr_delay_minutes)::DOUBLE / count(*) AS mean_delay
    FROM arrived AS one
    JOIN arrived AS two ON two.carrier = one.carrier AND two.flight_date = one.flight_date AND two.origin = one.dest
    WHERE two.crs_dep_minute - one.crs_arr_minute BETWEEN 30 AND 180
        AND one.origin <> one.dest AND two.origin <> two.dest AND one.origin <> two.dest
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY origin, dest) AS via_options
FROM options
QUALIFY row_number() OVER (PARTITION BY origin, dest ORDER BY mean_delay, trips DESC, via_airport) = 1

SELECT one.record_id, one.flight_date, one.dest AS via_airport, two.record_id AS onward_record_id,
    two.dep_minute - one.arr_minute AS wait_minutes, one.arr_delay_minutes::BIGINT + two.arr_delay_minutes AS trip_delay
FROM arrived AS one
LEFT JOIN (SELECT * FROM arrived WHERE dest = 'JFK') AS two
    ON two.flight_date = one.flight_date AND two.origin = one.dest AND two.dep_minute > one.arr_minute
WHERE one.origin = 'ORD' AND one.dest NOT IN ('ORD', 'JFK')
    AND one.flight_date IS NOT NULL AND one.arr_minute IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY one.record_id ORDER BY two.dep_minute, two.record_id) = 1

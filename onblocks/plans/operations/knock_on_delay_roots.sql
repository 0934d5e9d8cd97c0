WITH linked AS (
    SELECT *, row_number() OVER in_order AS leg_no, coalesce(
        late_aircraft_delay > 0 AND lag(arr_delay) OVER in_order > 0 AND lag(dest) OVER in_order = origin, false
    ) AS inherits_delay
    FROM aircraft_legs
    WINDOW in_order AS (PARTITION BY tail_num ORDER BY flight_date, crs_dep_time)
),
chained AS (
    SELECT *, count(*) FILTER (NOT inherits_delay) OVER (PARTITION BY tail_num ORDER BY leg_no) AS chain_no FROM linked
)
SELECT first(record_id ORDER BY leg_no) AS record_id, tail_num, first(origin ORDER BY leg_no) AS origin,
    count(*) - 1 AS legs_affected, (sum(late_aircraft_delay) FILTER (inherits_delay))::BIGINT AS knock_on_minutes,
    last(chained.record_id ORDER BY leg_no) AS last_record_id
FROM chained
GROUP BY tail_num, chain_no
HAVING count(*) > 1

WITH pairs AS (
    SELECT one.carrier, one.dest AS airport, two.crs_dep_minute - one.crs_arr_minute AS layover,
        coalesce(one.cancelled = '1.00' OR two.cancelled = '1.00', false) AS is_cancelled,
        layover::BIGINT - coalesce(one.arr_delay, 0) + coalesce(two.dep_delay, 0) < 20 AS is_too_tight
    FROM records AS one
    JOIN records AS two ON two.carrier = one.carrier AND two.flight_date = one.flight_date AND two.origin = one.dest
    WHERE one.record_id <> two.record_id AND layover BETWEEN 30 AND 180
)
SELECT carrier, airport, count(*) AS connections, count(*) FILTER (is_cancelled) AS lost_to_cancellation,
    count(*) FILTER (is_too_tight AND NOT is_cancelled) AS lost_to_delay,
    count(*) FILTER (is_too_tight OR is_cancelled) / count(*) AS lost_share
FROM pairs
GROUP BY ALL

WITH used AS (SELECT * FROM arrived WHERE has_period AND origin IS NOT NULL AND dest IS NOT NULL),
compared AS (
    SELECT own.record_id, own.carrier, own.arr_delay_minutes,
        avg(other.arr_delay_minutes) FILTER (other.carrier <> own.carrier) AS rival_mean
    FROM used AS own JOIN used AS other USING (origin, dest, flight_year, flight_month)
    GROUP BY ALL
)
SELECT carrier, count(*) AS flights, count(rival_mean) AS contested_flights,
    avg(arr_delay_minutes) FILTER (rival_mean IS NOT NULL) AS own_delay, avg(rival_mean) AS rival_delay
FROM compared
GROUP BY carrier

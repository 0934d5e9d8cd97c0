WITH tested AS (
    SELECT record_id, unnest([
        CASE WHEN flight_year <> year(flight_date) OR flight_month <> month(flight_date) THEN 'period' END,
        CASE WHEN arr_delay_minutes <> if(arr_delay < 0, 0, arr_delay) THEN 'delay_minutes' END,
        CASE WHEN arr_delay >= 15 AND arr_del15 <> 1 OR arr_delay < 15 AND arr_del15 <> 0 THEN 'late_flag' END,
        CASE WHEN actual_elapsed_time <> taxi_out::BIGINT + air_time + taxi_in THEN 'elapsed' END,
        CASE WHEN carrier_delay::BIGINT + weather_delay + nas_delay + security_delay + late_aircraft_delay
            <> arr_delay_minutes THEN 'causes' END,
        CASE WHEN cancelled NOT IN ('0.00', '1.00') OR diverted NOT IN ('0.00', '1.00') THEN 'flag' END,
        CASE WHEN cancelled = '1.00' AND arr_delay IS NOT NULL THEN 'cancelled_arrived' END,
        CASE WHEN list_count([crs_dep_time, dep_time, crs_arr_time, arr_time])
            > list_count([crs_dep_minute, dep_minute, crs_arr_minute, arr_minute]) THEN 'clock' END
    ]) AS rule_name
    FROM records
)
SELECT * FROM tested WHERE rule_name IS NOT NULL

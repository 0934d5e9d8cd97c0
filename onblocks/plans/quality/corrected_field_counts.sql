WITH compared AS (
    SELECT unnest([
            'flight_year', 'flight_quarter', 'flight_month', 'day_of_month', 'day_of_week', 'flight_date', 'carrier',
            'airline_id', 'ticket_code', 'tail_num', 'flight_num', 'origin', 'origin_city', 'origin_state',
            'origin_state_fips', 'origin_state_name', 'origin_wac', 'dest', 'dest_city', 'dest_state',
            'dest_state_fips', 'dest_state_name', 'dest_wac', 'crs_dep_time', 'dep_time', 'dep_delay',
            'dep_delay_minutes', 'dep_del15', 'dep_delay_group', 'dep_time_blk', 'taxi_out', 'wheels_off',
            'wheels_on', 'taxi_in', 'crs_arr_time', 'arr_time', 'arr_delay', 'arr_delay_minutes', 'arr_del15',
            'arr_delay_group', 'arr_time_blk', 'cancelled', 'cancellation_code', 'diverted', 'crs_elapsed_time',
            'actual_elapsed_time', 'air_time', 'flight_count', 'distance', 'distance_group', 'carrier_delay',
            'weather_delay', 'nas_delay', 'security_delay', 'late_aircraft_delay'
        ]) AS field_name,
        coalesce(unnest(stored.fields[:55]), '') AS before, coalesce(unnest(corrected.fields[:55]), '') AS after
    FROM stored_lines AS stored JOIN latest_corrections AS corrected ON corrected.row_key = stored.stored_key
    WHERE stored.line_kind = 'data'
)
SELECT field_name, count(*) FILTER (before = '') AS filled, count(*) FILTER (after = '') AS emptied,
    count(*) FILTER ('' NOT IN (before, after)) AS altered
FROM compared
WHERE before <> after
GROUP BY field_name

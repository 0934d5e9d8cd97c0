-- The readings of lines, keys and clocks on which the DuckDB statements of the queries build.
WITH every_line AS NOT MATERIALIZED (
    SELECT 'flight_lines' AS dataset, line_id, file_name, received_at, NULL AS stored_key, raw_line FROM flight_lines
    UNION ALL
    SELECT 'correction_lines', correction_id, NULL, received_at, NULL, raw_line FROM correction_lines
    UNION ALL
    SELECT 'stored_flights', NULL, NULL, NULL, row_key, entire_row FROM stored_flights
),
split_lines AS NOT MATERIALIZED (
    SELECT *, [
        CASE WHEN starts_with(field, '"') THEN regexp_replace(field[2:], '"("?)', '\1', 'g') ELSE field END
        FOR field IN regexp_extract_all(',' || raw_line, ',((?:"[^"]*"?)*[^,]*)', 1)
    ] AS fields
    FROM every_line
),
named_lines AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN len(fields) < 42 THEN 'short' WHEN fields[1] = 'Year' THEN 'header' ELSE 'data' END AS line_kind,
        fields[1] AS year_text, fields[3] AS month_text, fields[6] AS flight_date, fields[7] AS carrier,
        fields[11] AS flight_num, fields[12] AS origin, fields[18] AS dest, fields[38] AS delay_text,
        fields[42] AS cancelled
    FROM split_lines
),
typed_fields AS NOT MATERIALIZED (
    SELECT *,
        concat_ws('_', carrier, year_text, month_text, flight_date, origin) AS row_key,
        CASE WHEN year_text SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(year_text AS INTEGER) END AS flight_year,
        CASE WHEN month_text SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(month_text AS INTEGER) END AS flight_month,
        CASE WHEN delay_text SIMILAR TO '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'
            THEN TRY_CAST(TRY_CAST(delay_text AS DOUBLE) AS DECIMAL(28, 9)) END AS delay
    FROM named_lines
),
parsed_lines AS NOT MATERIALIZED (
    SELECT *, coalesce(
        line_kind = 'data' AND flight_month BETWEEN 1 AND 12 AND flight_date <> '' AND carrier <> '' AND dest <> ''
        AND delay IS NOT NULL, false
    ) AS is_complete
    FROM typed_fields
),
delivered_lines AS (SELECT * FROM parsed_lines WHERE dataset = 'flight_lines'),
delivered_data AS (SELECT * FROM delivered_lines WHERE line_kind = 'data'),
counted_lines AS (SELECT * FROM delivered_data WHERE is_complete AND cancelled = '0.00'),
survivors AS (
    SELECT * FROM delivered_data QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY line_id DESC) = 1
),
stored_lines AS (SELECT * FROM parsed_lines WHERE dataset = 'stored_flights'),
corrected_data AS (
    SELECT *, line_id AS correction_id FROM parsed_lines WHERE dataset = 'correction_lines' AND line_kind = 'data'
),
latest_corrections AS (
    SELECT * FROM corrected_data QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY correction_id DESC) = 1
),
csv_means AS (
    SELECT carrier, flight_month, count(*) AS flights, sum(delay)::DOUBLE / count(*) AS mean_delay
    FROM counted_lines
    WHERE flight_year = 2007
    GROUP BY ALL
),
table_means AS (
    SELECT line.carrier, line.flight_month, count(*) AS flights, sum(delay)::DOUBLE / count(*) AS mean_delay
    FROM stored_flights AS cells JOIN stored_lines AS line ON line.stored_key = cells.row_key
    WHERE cells.flight_year = '2007' AND cells.cancelled = '0.00'
        AND is_complete AND line.flight_year = 2007 AND line.cancelled <> '1'
    GROUP BY ALL
),
keyed_values AS (
    SELECT delay_key,
        CASE WHEN split_part(delay_key, '_', 3) SIMILAR TO '\+?0*([1-9]|1[0-2])'
            THEN split_part(delay_key, '_', 3)::INTEGER END AS key_month,
        CASE WHEN delay_text SIMILAR TO '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'
            THEN TRY_CAST(round(TRY_CAST(delay_text AS DOUBLE) * 1e9) AS HUGEINT) END AS billionths
    FROM keyed_delays
    WHERE delay_key IS NOT NULL
),
clocks AS (
    SELECT printf('%02d%02d', minute // 60, minute % 60) AS clock, minute::INTEGER AS minute
    FROM range(1441) AS minutes (minute)
),
records AS (
    SELECT flight_records.*,
        crs_dep.minute AS crs_dep_minute, dep.minute AS dep_minute,
        crs_arr.minute AS crs_arr_minute, arr.minute AS arr_minute,
        flight_date::TIMESTAMP + to_minutes(crs_dep.minute) AS scheduled_at,
        carrier IS NOT NULL AND flight_year IS NOT NULL AND flight_month BETWEEN 1 AND 12 AS has_period
    FROM flight_records
    LEFT JOIN clocks AS crs_dep ON crs_dep.clock = crs_dep_time
    LEFT JOIN clocks AS dep ON dep.clock = dep_time
    LEFT JOIN clocks AS crs_arr ON crs_arr.clock = crs_arr_time
    LEFT JOIN clocks AS arr ON arr.clock = arr_time
),
flown AS (SELECT * FROM records WHERE cancelled = '0.00'),
arrived AS (SELECT * FROM flown WHERE arr_delay_minutes IS NOT NULL),
aircraft_legs AS (
    SELECT * FROM records
    WHERE tail_num IS NOT NULL AND scheduled_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tail_num, flight_date, crs_dep_time ORDER BY record_id DESC) = 1
        AND cancelled = '0.00'
)

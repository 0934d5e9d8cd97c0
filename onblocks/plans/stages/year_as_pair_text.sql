WITH years AS (SELECT carrier, map(list(flight_month), list(mean_delay)) AS means FROM table_means GROUP BY carrier)
SELECT carrier, array_to_string(
    [format('({}, {})', month, coalesce(floor(means[month] + 0.5)::INTEGER, 0)) FOR month IN range(1, 13)], ', '
) AS report
FROM years

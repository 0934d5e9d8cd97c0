WITH months AS (SELECT carrier, flight_month, floor(mean_delay + 0.5)::INTEGER AS avg_delay FROM table_means)
SELECT *, array_to_string(
    [format('({}, {})', month, if(month = flight_month, avg_delay, 0)) FOR month IN range(1, 13)], ', '
) AS report
FROM months

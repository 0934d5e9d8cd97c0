SELECT carrier || chr(9) || array_to_string([
    format('({}, {})', month, if(month = flight_month, floor(mean_delay + 0.5)::INTEGER, 0)) FOR month IN range(1, 13)
], ', ') AS report_line
FROM table_means

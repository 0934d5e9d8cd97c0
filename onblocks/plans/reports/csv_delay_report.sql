WITH months AS (SELECT carrier, flight_month, ceil(mean_delay)::INTEGER AS avg_delay FROM csv_means),
years AS (SELECT carrier, map(list(flight_month), list(avg_delay)) AS by_month FROM months GROUP BY carrier)
SELECT carrier, flight_month, avg_delay,
    [if(month <= flight_month, coalesce(by_month[month], 0), 0) FOR month IN range(1, 13)]::VARCHAR AS report
FROM months JOIN years USING (carrier)

WITH years AS (SELECT carrier, map(list(flight_month), list(mean_delay)) AS means FROM csv_means GROUP BY carrier)
SELECT carrier, [coalesce(ceil(means[month])::INTEGER, 0) FOR month IN range(1, 13)]::VARCHAR AS report FROM years

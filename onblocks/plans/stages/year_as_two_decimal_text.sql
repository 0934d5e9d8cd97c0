WITH months AS (
    SELECT carrier, flight_month, if(sum(delay) < 0, '-', '') AS sign,
        ((abs(sum(delay)) * 1000)::DOUBLE / count(*) + 5) / 10 AS hundredths
    FROM counted_lines
    WHERE flight_year = 2007
    GROUP BY ALL
),
years AS (
    SELECT carrier, map(list(flight_month), list(sign || (floor(hundredths)::BIGINT * 0.01))) AS means
    FROM months
    GROUP BY carrier
)
SELECT carrier,
    array_to_string([format('({}, {})', month, coalesce(means[month], '0')) FOR month IN range(1, 13)], ', ') AS report
FROM years

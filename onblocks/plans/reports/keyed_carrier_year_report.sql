WITH months AS (
    SELECT split_part(delay_key, '_', 1) AS carrier, split_part(delay_key, '_', 2) AS key_year, key_month,
        count(*) AS value_count, if(sum(billionths) < 0, '-', '') AS sign,
        (abs(sum(billionths)) // count(*) + 5000000) // 10000000 AS hundredths
    FROM keyed_values
    WHERE key_month IS NOT NULL AND billionths IS NOT NULL
    GROUP BY ALL
),
years AS (
    SELECT carrier, key_year, sum(value_count)::BIGINT AS value_count, count(*)::INTEGER AS months_present,
        map(list(key_month), list(sign || (hundredths::BIGINT * 0.01))) AS means
    FROM months
    GROUP BY ALL
)
SELECT carrier, key_year, value_count, months_present,
    array_to_string([format('({}, {})', month, coalesce(means[month], '0')) FOR month IN range(1, 13)], ', ') AS report
FROM years

WITH means AS (
    SELECT delay_key, key_month, count(billionths) AS value_count, if(sum(billionths) < 0, '-', '') AS sign,
        (abs(sum(billionths)) // nullif(count(billionths), 0) + 5000000) // 10000000 AS hundredths
    FROM keyed_values
    GROUP BY ALL
)
SELECT delay_key, key_month, value_count, array_to_string([
    format('({}, {})', month, coalesce(if(month = key_month, sign || (hundredths::BIGINT * 0.01), NULL), '0'))
    FOR month IN range(1, 13)
], ', ') AS report
FROM means

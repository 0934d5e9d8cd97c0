SELECT delay_key, count(billionths) AS value_count, avg(billionths) / 1e9 AS mean_delay,
    if(sum(billionths) < 0, '-', '')
        || (((abs(sum(billionths)) // nullif(value_count, 0) + 5000000) // 10000000)::BIGINT * 0.01) AS mean_text
FROM keyed_values
GROUP BY delay_key

SELECT delay_key, count(*) AS key_rows, key_month FROM keyed_values GROUP BY ALL

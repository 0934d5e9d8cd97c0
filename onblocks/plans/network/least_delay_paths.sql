WITH RECURSIVE routes AS (
    SELECT origin, dest, greatest(ceil(avg(arr_delay_minutes)), 0)::BIGINT AS cost
    FROM arrived
    WHERE origin IS NOT NULL AND dest <> 'ORD'
    GROUP BY ALL
),
walks AS (
    SELECT 'ORD' AS airport, 0::BIGINT AS total_delay, 0 AS legs, NULL::VARCHAR AS previous_airport
    UNION ALL
    SELECT dest, min(total_delay + cost), legs + 1, first(origin ORDER BY total_delay + cost, origin)
    FROM walks JOIN routes ON origin = airport
    WHERE legs < (SELECT count(DISTINCT dest) FROM routes)
    GROUP BY dest, legs
)
SELECT * FROM walks WHERE legs > 0 QUALIFY row_number() OVER (PARTITION BY airport ORDER BY total_delay, legs) = 1

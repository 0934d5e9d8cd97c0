WITH banded AS (
    SELECT carrier, least(greatest(floor(arr_delay / 15), -2), 12) AS own_band,
        unnest(range(-2, 13))::INTEGER AS delay_band
    FROM flown
    WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL
)
SELECT carrier, delay_band, count(*) FILTER (own_band = delay_band) AS flights,
    count(*) FILTER (own_band <= delay_band) / count(*) AS cumulative_share
FROM banded
GROUP BY carrier, delay_band

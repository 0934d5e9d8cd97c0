WITH used AS (
    SELECT record_id, unnest(['carrier', 'origin', 'dest']) AS field_name, unnest([carrier, origin, dest]) AS code
    FROM flight_records
),
listed AS (
    SELECT 'carrier' AS field_name, carrier AS code FROM carriers
    UNION ALL
    SELECT unnest(['origin', 'dest']), airport FROM airports
)
SELECT used.field_name, used.code, count(*) AS records, min(record_id) AS first_record_id,
    min(repair.code) AS suggested_code
FROM used
ANTI JOIN listed USING (field_name, code)
LEFT JOIN listed AS repair ON repair.field_name = used.field_name
    AND repair.code = translate(trim(used.code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE used.code IS NOT NULL
GROUP BY ALL

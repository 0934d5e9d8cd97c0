WITH cells AS (
    SELECT unnest(range(55)) AS field_index, nullif(unnest(list_resize(fields, 55)), '') AS text FROM delivered_data
),
numbers AS (
    SELECT *, true AS is_cell, CASE
        WHEN text SIMILAR TO '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'
            AND isfinite(TRY_CAST(text AS DOUBLE))
        THEN TRY_CAST(text AS DOUBLE)
    END AS number
    FROM cells
)
SELECT field_index::INTEGER AS field_index, count(is_cell) - count(text) AS empty_values, count(text) AS filled_values,
    count(DISTINCT text) AS distinct_values, coalesce(max(length(text)), 0)::INTEGER AS max_length,
    count(number) AS numeric_values, min(number) AS min_number, max(number) AS max_number
FROM range(55) AS every_field (field_index) LEFT JOIN numbers USING (field_index)
GROUP BY every_field.field_index

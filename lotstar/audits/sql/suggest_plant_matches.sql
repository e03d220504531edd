SELECT spelling, row_count, plant_name AS suggestion, distance
FROM (
    SELECT spelling, row_count, plant_name,
        -- DuckDB counts bytes, so the wider characters of each pair are first swapped for unused one-byte ones.
        array_to_string(list_distinct(regexp_extract_all(spelling || lower(plant_name), '[^\x00-\x7F]')), '') AS wide,
        levenshtein(translate(spelling, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                    translate(lower(plant_name), wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT AS distance
    FROM (
        SELECT spelling, row_count, unnest((SELECT list_append(list(plant_name), NULL) FROM dw_plant)) AS plant_name
        FROM $spelling_matches
        WHERE column_name = 'plant_name' AND spelling <> '' AND rule_id IS NULL
            AND spelling NOT IN (SELECT lower(plant_name) FROM dw_plant)
    )
)
WHERE distance <= 2 OR plant_name IS NULL
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY distance NULLS LAST, plant_name) = 1

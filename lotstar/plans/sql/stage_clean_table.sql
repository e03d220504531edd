WITH cleaned AS (SELECT *, 1 AS load_key FROM $cleaned_extract)
SELECT * EXCLUDE (received_at, too_long, load_key) FROM $staged_rows

WITH raw AS (SELECT *, NULL::TIMESTAMP AS received_at FROM $load_csv_extract),
cleaned AS (SELECT *, 1 AS load_key FROM $cleaned_rows)
SELECT * EXCLUDE (load_key) FROM $loaded_facts

WITH cleaned AS (SELECT *, date_trunc('quarter', received_at)::DATE AS load_key FROM $cleaned_extract)
SELECT * EXCLUDE (season, load_key), load_key AS load_quarter FROM $loaded_facts

-- Every column but the surrogate ids, whose values carry no meaning.
WITH cleaned AS (SELECT *, 1 AS load_key FROM $cleaned_extract)
SELECT * EXCLUDE (load_key) FROM $loaded_facts

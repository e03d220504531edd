WITH raw AS (SELECT * FROM batch_data_raw)
SELECT * FROM $cleaned_rows

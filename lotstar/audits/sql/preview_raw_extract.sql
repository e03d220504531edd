SELECT * EXCLUDE (received_at), received_at, (SELECT count(*) FROM batch_data_raw) AS total_rows
FROM (SELECT received_at, * EXCLUDE (received_at) FROM batch_data_raw ORDER BY ALL NULLS FIRST LIMIT 3)

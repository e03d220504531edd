SELECT batch_number, row_number() OVER (ORDER BY batch_number) AS dense_id, batch_id AS stored_id
FROM (SELECT DISTINCT coalesce(nullif(trim(batch_number, ' '), ''), 'B-UNKNOWN') AS batch_number FROM batch_data_raw)
FULL JOIN dw_batch USING (batch_number)

SELECT file_id, CASE status WHEN 'good' THEN 'loaded' WHEN 'bad' THEN 'rejected' ELSE status END AS status,
    count(nulls) AS staged_rows, coalesce(sum(nulls), 0)::BIGINT AS null_fields
FROM $check_csv_files
LEFT JOIN (SELECT file_id, 21 - list_count([*COLUMNS(* EXCLUDE (file_id))]) AS nulls FROM $load_csv_extract)
    USING (file_id)
GROUP BY ALL

-- One row per extract row and column, with the value as written and trimmed.
SELECT column_name, written, trim(written, ' ') AS text, received_at
FROM batch_data_raw UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (received_at))))

WITH counters AS (
    SELECT DISTINCT split_part(trim(batch_number, ' '), '-', 3)::BIGINT AS counter
    FROM (SELECT batch_number FROM dw_batch UNION ALL SELECT batch_number FROM batch_data_raw)
    WHERE regexp_full_match(batch_number, ' *[Bb]-\d{8}-\d{7,18} *')
)
SELECT counter + 1 AS gap_start, next_counter - 1 AS gap_end, next_counter - counter - 1 AS missing
FROM (SELECT counter, lead(counter) OVER (ORDER BY counter) AS next_counter FROM counters)
WHERE next_counter > counter + 1

SELECT upper(spelling) AS batch_key, list_sort(list(DISTINCT spelling)) AS spellings,
    count(*) FILTER (is_stored) AS stored_members, count(*) FILTER (NOT is_stored) AS raw_rows
FROM (
    SELECT batch_number AS spelling, true AS is_stored FROM dw_batch
    UNION ALL
    SELECT trim(batch_number, ' '), false FROM batch_data_raw WHERE trim(batch_number, ' ') <> ''
)
GROUP BY batch_key
HAVING count(DISTINCT spelling) > 1

WITH numbers AS (
    SELECT upper(trim(batch_number, ' ')) AS number, made_on,
        if(regexp_full_match(number, 'B-\d{8}-\d{7,}') AND number[3:6] <> '0000',
           try_cast(concat_ws('-', number[3:6], number[7:8], number[9:10]) AS DATE), NULL) AS number_date
    FROM $dated_extract
)
SELECT number AS batch_number, made_on AS production_date,
    CASE WHEN number_date IS NULL THEN 'malformed'
         WHEN made_on IS NULL THEN 'date_missing'
         WHEN made_on <> number_date THEN 'date_differs' END AS problem,
    number_date, count(*) AS row_count
FROM numbers
WHERE number <> '' AND problem IS NOT NULL
GROUP BY ALL

-- The extract with `made_on`, its production date if that is a real one.
SELECT *,
    if(regexp_full_match(production_date, ' *\d{4}-\d\d-\d\d *') AND NOT contains(production_date, '0000-'),
       try_cast(production_date AS DATE), NULL) AS made_on
FROM batch_data_raw

WITH placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
        [batch_number, plant_name, sku_code] AS keys,
        [*COLUMNS('^(units|quality|carbon|waste|energy|water)_.*')] AS measures
    FROM $dated_extract
)
SELECT window_start, count(*) AS row_count,
    count(*) FILTER (made_on IS NULL) AS bad_date_rows,
    count(*) FILTER (len(list_filter(keys, lambda text: trim(text, ' ') <> '')) < 3) AS missing_key_rows,
    count(*) FILTER (len(list_filter(measures, lambda text: regexp_matches(text, '^ *-\d'))) > 0) AS negative_rows,
    10 * greatest(bad_date_rows, missing_key_rows, negative_rows) > row_count AS alert
FROM placed
GROUP BY window_start

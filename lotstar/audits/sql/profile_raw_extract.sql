SELECT column_name, count(*) AS total_rows,
    count(*) FILTER (written IS NULL) AS null_rows,
    count(*) FILTER (text = '') AS blank_rows,
    count(*) FILTER (text <> '' AND (written LIKE ' %' OR written LIKE '% ')) AS padded_rows,
    count(DISTINCT written) AS distinct_values,
    count(DISTINCT lower(text)) FILTER (text <> '') AS distinct_folded,
    max(length(written))::INT AS max_length
FROM $raw_values
GROUP BY column_name

SELECT column_name, max_allowed,
    count(*) FILTER (length(text) > max_allowed) AS too_long_rows,
    count(DISTINCT text) FILTER (length(text) > max_allowed) AS too_long_values,
    max(length(text))::INT AS max_length
FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM $cleaned_extract) ON COLUMNS(*) INTO NAME column_name VALUE text)
JOIN $text_columns USING (column_name)
GROUP BY ALL

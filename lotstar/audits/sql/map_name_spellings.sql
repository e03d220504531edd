SELECT column_name, spelling,
    coalesce(canonical, if(spelling = '', placeholder, array_to_string(list_transform(
        regexp_extract_all(spelling, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
        lambda run: upper(run[1]) || run[2:]), ''))) AS clean_value,
    rule_id, row_count
FROM $spelling_matches JOIN $text_columns USING (column_name)
QUALIFY row_number() OVER (PARTITION BY column_name, spelling ORDER BY rule_id) = 1

-- What each trimmed text of the relation `texts` is cleaned to in its column.
SELECT column_name, text, max_allowed,
    CASE
        WHEN text = '' THEN placeholder
        WHEN column_name = 'batch_number' THEN text
        WHEN column_name IN ('shift', 'line_number', 'sku_code') THEN upper(text)
        ELSE coalesce(
            (SELECT arg_min(canonical, rule_id) FROM name_rules AS rule
             WHERE rule.column_name = seen.column_name
               AND rule.column_name IN ('plant_name', 'country', 'region', 'continent')
               AND (match_kind = 'equals' AND lower(text) = pattern
                    OR match_kind = 'contains' AND contains(lower(text), pattern))),
            array_to_string(list_transform(
                regexp_extract_all(text, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
                lambda run: upper(run[1]) || lower(run[2:])), ''))
    END AS clean
FROM (SELECT DISTINCT column_name, text FROM texts) AS seen JOIN $text_columns USING (column_name)

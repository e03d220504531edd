-- Each place-name spelling with every rule that matches it, or with nulls if none does.
SELECT seen.*, rule_id, canonical
FROM (
    SELECT column_name, coalesce(lower(text), '') AS spelling, count(*) AS row_count
    FROM $raw_values
    WHERE column_name IN ('plant_name', 'country', 'region', 'continent')
    GROUP BY ALL
) AS seen
LEFT JOIN name_rules AS rule ON rule.column_name = seen.column_name AND spelling <> ''
    AND (match_kind = 'equals' AND spelling = pattern OR match_kind = 'contains' AND contains(spelling, pattern))

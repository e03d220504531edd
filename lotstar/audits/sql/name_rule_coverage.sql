SELECT rule_id,
    coalesce(sum(row_count), 0)::BIGINT AS matched_rows,
    coalesce(sum(row_count) FILTER (rule_id = winner), 0)::BIGINT AS won_rows,
    CASE WHEN matched_rows = 0 THEN 'unused' WHEN won_rows = 0 THEN 'shadowed' ELSE 'active' END AS status
FROM name_rules
LEFT JOIN (SELECT *, min(rule_id) OVER (PARTITION BY column_name, spelling) AS winner FROM $spelling_matches)
    USING (rule_id)
GROUP BY rule_id

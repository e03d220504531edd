WITH texts AS (SELECT column_name, written, coalesce(text, '') AS text FROM $raw_values)
SELECT column_name,
    CASE WHEN text = '' THEN 'defaulted'
         WHEN lower(clean) <> lower(text) THEN 'renamed'
         WHEN clean <> text THEN 'recased'
         WHEN clean <> written THEN 'trimmed'
         ELSE 'kept' END AS outcome,
    count(*) AS row_count, count(DISTINCT written) AS distinct_values
FROM texts JOIN $text_dictionary USING (column_name, text)
GROUP BY ALL

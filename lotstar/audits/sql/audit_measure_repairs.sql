WITH readings AS (
    SELECT measure, produced, trim(written, ' ') AS text
    FROM (
        SELECT *, greatest(try_cast(regexp_extract(units_produced, '^ *(-?\d+) *\z', 1) AS INT), 0) AS produced
        FROM batch_data_raw
    ) UNPIVOT INCLUDE NULLS (written FOR measure IN (COLUMNS('^(units|quality|carbon|waste|energy|water)_.*')))
),
judged AS (
    SELECT measure,
        CASE WHEN measure LIKE 'units%' THEN try_cast(text AS INT)
             WHEN measure LIKE 'quality%' THEN try_cast(replace(text, ',', '.') AS DECIMAL(10, 4))
             ELSE try_cast(replace(text, ',', '.') AS DECIMAL(18, 6)) END AS number,
        CASE measure WHEN 'quality_test_score' THEN 100 WHEN 'units_rejected' THEN produced END AS cap,
        CASE WHEN coalesce(text, '') = '' THEN 'missing'
             WHEN NOT regexp_full_match(text, '-?\d+([.,]\d+)?') THEN 'malformed'
             WHEN measure LIKE 'units%' AND NOT regexp_full_match(text, '-?\d+') THEN 'malformed'
             WHEN number IS NULL THEN 'overflow'
             WHEN number < 0 THEN 'negative'
             WHEN number > cap THEN 'capped'
             ELSE 'kept' END AS outcome
    FROM readings
)
SELECT measure, outcome, count(*) AS row_count,
    sum(CASE outcome WHEN 'kept' THEN number WHEN 'capped' THEN cap ELSE 0 END)::DECIMAL(38, 6) AS cleaned_total
FROM judged
GROUP BY ALL

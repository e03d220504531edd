WITH offered AS (
    SELECT column_name, given,
        CASE WHEN column_name LIKE '%id' THEN given
             WHEN column_name LIKE 'units%' THEN try_cast(given AS INT)
             WHEN column_name LIKE 'quality%' THEN try_cast(round(given, 4) AS DECIMAL(10, 4))
             ELSE try_cast(round(given, 6) AS DECIMAL(18, 6)) END AS converted,
        CASE column_name WHEN 'quality_test_score' THEN 100 WHEN 'units_rejected' THEN produced END AS cap
    FROM (SELECT COLUMNS(*)::DECIMAL(38, 8), units_produced AS produced FROM fact_backfill)
    UNPIVOT INCLUDE NULLS (given FOR column_name IN (COLUMNS(* EXCLUDE (produced))))
)
SELECT column_name,
    count(*) - count(given) AS null_rows,
    count(given) - count(converted) AS overflow_rows,
    count(*) FILTER (converted <> given) AS rounded_rows,
    count(*) FILTER (column_name NOT LIKE '%id' AND (given < 0 OR given > cap)) AS out_of_range_rows
FROM offered
GROUP BY column_name

-- Scores are counted in whole ten-thousandths of a point.
WITH RECURSIVE totals AS (
    SELECT plant_id, full_date, count(*) AS facts, (sum(quality_test_score) * 10000)::HUGEINT AS ticks
    FROM $dated_facts WHERE quality_test_score > 0 GROUP BY ALL
),
days AS MATERIALIZED (
    SELECT plant_id, full_date, row_number() OVER (plant ORDER BY full_date) AS day_no,
        (10 * ticks // facts + 5) // 10 AS day_score,
        (10 * sum(ticks) OVER plant // sum(facts) OVER plant + 5) // 10 AS target
    FROM totals WINDOW plant AS (PARTITION BY plant_id)
),
chart AS (
    SELECT DISTINCT plant_id, 0::BIGINT AS day_no, 0::HUGEINT AS cusum FROM days
    UNION ALL
    SELECT days.plant_id, days.day_no, greatest(0, if(cusum > 120000, 0, cusum) + target - day_score - 10000)
    FROM chart JOIN days ON days.plant_id = chart.plant_id AND days.day_no = chart.day_no + 1
)
SELECT plant_id, full_date, (day_score::BIGINT * 0.0001)::DECIMAL(10, 4) AS day_score,
    (target::BIGINT * 0.0001)::DECIMAL(10, 4) AS target, (cusum::BIGINT * 0.0001)::DECIMAL(18, 4) AS cusum,
    cusum > 120000 AS alarm
FROM days JOIN chart USING (plant_id, day_no)

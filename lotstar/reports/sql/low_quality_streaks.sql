WITH production_days AS (
    SELECT plant_id, full_date, count(*) AS facts, sum(units_rejected) AS units_rejected,
        sum(quality_test_score) < 82 * count(*) AS is_low,
        row_number() OVER (PARTITION BY plant_id ORDER BY full_date) AS day_no
    FROM $dated_facts
    WHERE quality_test_score > 0
    GROUP BY plant_id, full_date
)
SELECT plant_id, min(full_date) AS first_day, max(full_date) AS last_day, count(*) AS days,
    sum(facts)::BIGINT AS facts, sum(units_rejected)::BIGINT AS units_rejected
FROM (
    SELECT *, day_no - row_number() OVER (PARTITION BY plant_id ORDER BY full_date) AS streak
    FROM production_days WHERE is_low
)
GROUP BY plant_id, streak
HAVING count(*) >= 3

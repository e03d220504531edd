WITH grid AS (SELECT plant_id, unnest((SELECT list(full_date) FROM $calendar_days)) AS full_date FROM dw_plant),
filled AS (
    SELECT plant_id, full_date, count(DISTINCT shift) AS shifts
    FROM dw_fact JOIN dw_date USING (date_id) JOIN dw_batch USING (batch_id)
    WHERE shift IN ('A', 'B')
    GROUP BY ALL
)
SELECT plant_id, date_trunc('month', full_date)::DATE AS month,
    2 * count(*) AS expected_slots, coalesce(sum(shifts), 0)::BIGINT AS filled_slots,
    count(*) - count(shifts) AS idle_days, min(full_date) FILTER (shifts IS NULL) AS first_idle_day
FROM grid LEFT JOIN filled USING (plant_id, full_date)
GROUP BY ALL

WITH made AS (SELECT * FROM dw_fact JOIN dw_batch USING (batch_id) WHERE units_produced > 0)
SELECT plant_id, shift, line_number, count(*) AS facts, sum(units_rejected) / sum(units_produced) AS reject_rate,
    (SELECT sum(units_rejected) / sum(units_produced) FROM made AS rest
     WHERE rest.plant_id = own.plant_id AND (rest.shift <> own.shift OR rest.line_number <> own.line_number))
        AS rest_reject_rate,
    avg(quality_test_score) FILTER (quality_test_score > 0) AS mean_quality,
    1000 * sum(waste_kg)::DOUBLE / sum(units_produced) AS waste_per_1000
FROM made AS own
GROUP BY plant_id, shift, line_number

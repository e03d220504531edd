WITH readings AS (SELECT * FROM $resource_readings JOIN dw_date USING (date_id)),
measured AS (SELECT * FROM readings WHERE units_produced > 0 AND amount > 0),
pairs AS (
    SELECT plant_id, product_id, resource, sum(amount)::DOUBLE / sum(units_produced) AS pair_rate
    FROM measured GROUP BY ALL
),
products AS (
    SELECT product_id, resource, sum(amount)::DOUBLE / sum(units_produced) AS product_rate FROM measured GROUP BY ALL
)
SELECT plant_id, year, resource, sum(amount)::DECIMAL(28, 6) AS reported,
    count(*) FILTER (units_produced > 0 AND amount = 0) AS zeroed_facts,
    sum(if(units_produced > 0 AND amount = 0, units_produced * coalesce(pair_rate, product_rate, 0), amount))
        AS restated
FROM readings LEFT JOIN pairs USING (plant_id, product_id, resource) LEFT JOIN products USING (product_id, resource)
GROUP BY ALL

WITH rates AS (
    SELECT batch_id, plant_id, product_id, date_id, resource,
        (amount::DECIMAL(28, 6) * 1000000)::HUGEINT / (units_produced * 1e6) AS per_unit
    FROM $resource_readings WHERE units_produced > 0 AND amount > 0
),
quartiles AS (SELECT product_id, resource, quantile_cont(per_unit, [0.25, 0.75]) AS q FROM rates GROUP BY ALL)
SELECT rates.*, q[2] + 3 * (q[2] - q[1]) AS fence
FROM rates JOIN quartiles USING (product_id, resource)
WHERE per_unit > fence

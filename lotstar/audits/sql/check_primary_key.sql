WITH keys AS (
    SELECT batch_id, plant_id, product_id, date_id,
        count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS offered_rows,
        count(DISTINCT (units_produced, units_rejected, quality_test_score,
                        carbon_emissions_kg_co2e, waste_kg, energy_kwh, water_liters)) AS versions
    FROM (SELECT *, true AS is_stored FROM dw_fact UNION ALL SELECT *, false FROM fact_backfill)
    GROUP BY ALL
)
SELECT batch_id, plant_id, product_id, date_id,
    CASE WHEN list_count([batch_id, plant_id, product_id, date_id]) < 4 THEN 'null_key'
         WHEN stored_rows > 0 AND offered_rows > 0 THEN 'already_stored'
         WHEN offered_rows > 1 THEN 'repeated' END AS violation,
    stored_rows, offered_rows, versions
FROM keys
WHERE violation IS NOT NULL

WITH typed AS (
    SELECT batch_id, plant_id, product_id, date_id,
        try_cast(COLUMNS('^units_.*') AS INT),
        try_cast(round(quality_test_score, 4) AS DECIMAL(10, 4)) AS quality_test_score,
        try_cast(round(COLUMNS('^(carbon|waste|energy|water)_.*'), 6) AS DECIMAL(18, 6))
    FROM fact_backfill
    SEMI JOIN dw_batch USING (batch_id)
    SEMI JOIN dw_plant USING (plant_id)
    SEMI JOIN dw_product USING (product_id)
    SEMI JOIN dw_date USING (date_id)
),
together AS (
    SELECT *, false AS inserted FROM dw_fact
    UNION ALL
    SELECT *, true FROM typed WHERE COLUMNS(*) IS NOT NULL
)
SELECT *, count(*) FILTER (inserted) OVER same_key AS offered_rows
FROM together
WINDOW same_key AS (PARTITION BY batch_id, plant_id, product_id, date_id)
QUALIFY row_number() OVER (
    same_key ORDER BY inserted, units_produced, units_rejected, quality_test_score,
        carbon_emissions_kg_co2e, waste_kg, energy_kwh, water_liters) = 1

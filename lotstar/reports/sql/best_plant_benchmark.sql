WITH pairs AS (
    SELECT product_id, plant_id, sum(units_produced)::BIGINT AS units_produced,
        sum(carbon_emissions_kg_co2e)::DECIMAL(28, 6) AS emissions,
        (sum(carbon_emissions_kg_co2e) * 1000000)::HUGEINT / (1000 * sum(units_produced)) AS emissions_per_1000
    FROM dw_fact
    WHERE units_produced > 0 AND carbon_emissions_kg_co2e > 0
    GROUP BY ALL
)
SELECT *, first_value(plant_id) OVER cleanest_first AS best_plant_id,
    units_produced * first_value(emissions_per_1000) OVER cleanest_first / 1000 AS achievable_emissions
FROM pairs
WINDOW cleanest_first AS (PARTITION BY product_id ORDER BY emissions_per_1000, plant_id)

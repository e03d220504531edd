WITH weighted AS (
    SELECT *, units_produced / 1500 AS u, 1 + 0.07 * sin(2 * pi() * dayofyear(full_date) / 365.25) AS s,
        (full_date - min(full_date) OVER ()) / greatest(1, max(full_date) OVER () - min(full_date) OVER ()) AS t
    FROM $dated_facts JOIN dw_plant USING (plant_id) LEFT JOIN plant_rules USING (plant_name)
    WHERE units_produced > 0
)
SELECT plant_id, count(*) AS facts,
    sum(carbon_emissions_kg_co2e) / nullif(sum(u * s * (1 - 0.12 * t) * coalesce(emission_mult, 1)), 0)
        AS base_emissions,
    sum(waste_kg) / nullif(sum(u * (1 - 0.10 * t) * coalesce(waste_mult, 1)), 0) AS base_waste,
    sum(energy_kwh) / sum(u * s) AS base_energy,
    sum(water_liters) / sum(u * s) AS base_water,
    avg(quality_test_score - 3 * t - coalesce(quality_bonus, 0)) AS base_quality
FROM weighted
GROUP BY plant_id

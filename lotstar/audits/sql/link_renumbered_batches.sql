WITH RECURSIVE prints AS (
    SELECT DISTINCT upper(batch_number) AS number,
        (production_date, plant_name, sku_code, units_produced, units_rejected, quality_test_score,
         carbon_emissions_kg_co2e, waste_kg, energy_kwh, water_liters) AS fingerprint
    FROM $cleaned_extract
    WHERE upper(batch_number) <> 'B-UNKNOWN'
),
links AS (
    SELECT DISTINCT one.number, other.number AS neighbour
    FROM prints AS one JOIN prints AS other USING (fingerprint)
    WHERE one.number <> other.number
),
reachable AS (
    SELECT number, number AS reached FROM links
    UNION
    SELECT reachable.number, neighbour FROM reachable JOIN links ON links.number = reached
)
SELECT number AS batch_number, min(reached) AS group_number, count(*) AS group_size FROM reachable GROUP BY number

WITH measured AS (
    SELECT * FROM $resource_readings JOIN dw_date USING (date_id) JOIN dw_plant USING (plant_id)
    WHERE units_produced > 0 AND amount > 0 AND full_date <> DATE '2000-01-01'
),
seasons AS (
    SELECT country, resource, season, count(*) AS facts, 1000 * sum(amount)::DOUBLE / sum(units_produced) AS per_1000
    FROM measured GROUP BY ALL
),
years AS (
    SELECT country, resource, 1000 * sum(amount)::DOUBLE / sum(units_produced) AS overall FROM measured GROUP BY ALL
)
SELECT seasons.*, per_1000 / overall AS season_index FROM seasons JOIN years USING (country, resource)

-- Every column but the surrogate id, whose values carry no meaning.
WITH offered AS (
    SELECT plant_name, city, country, region, continent, true AS inserted, count(*) AS votes
    FROM $cleaned_extract
    WHERE length(plant_name) <= 255
        AND greatest(length(city), length(country), length(region), length(continent)) <= 100
    GROUP BY ALL
)
SELECT * EXCLUDE (votes), count(*) FILTER (inserted) OVER member AS variants
FROM (SELECT * FROM offered UNION ALL SELECT * EXCLUDE (plant_id), false, 0 FROM dw_plant)
WINDOW member AS (PARTITION BY plant_name, city, country)
QUALIFY row_number() OVER (member ORDER BY inserted, votes DESC, region, continent) = 1

WITH facts AS (SELECT * FROM $dated_facts)
SELECT days.plant_id, days.full_date, count(DISTINCT facts.full_date) AS active_days,
    sum(units_produced)::BIGINT AS units_produced,
    sum(units_rejected) / nullif(sum(units_produced), 0) AS reject_rate,
    1000 * sum(energy_kwh)::DOUBLE / nullif(sum(units_produced), 0) AS energy_per_1000
FROM (SELECT DISTINCT plant_id, full_date FROM facts) AS days
JOIN facts ON facts.plant_id = days.plant_id AND facts.full_date BETWEEN days.full_date - 27 AND days.full_date
GROUP BY ALL

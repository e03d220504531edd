WITH months AS (SELECT plant_id, year, month, sum(carbon_emissions_kg_co2e) AS kg FROM $dated_facts GROUP BY ALL)
SELECT this.plant_id, this.year, this.month, this.kg AS emissions,
    sum(other.kg) FILTER (other.year = this.year) AS ytd_emissions,
    sum(other.kg) FILTER (other.year = this.year - 1 AND other.month = this.month) AS prior_emissions,
    sum(other.kg) FILTER (other.year = this.year - 1) AS prior_ytd_emissions,
    ytd_emissions::DOUBLE / nullif(prior_ytd_emissions, 0) AS ytd_ratio
FROM months AS this JOIN months AS other ON other.plant_id = this.plant_id AND other.month <= this.month
GROUP BY this.plant_id, this.year, this.month, this.kg

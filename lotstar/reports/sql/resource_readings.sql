-- One row per fact and resource.
UNPIVOT dw_fact ON carbon_emissions_kg_co2e, waste_kg, energy_kwh, water_liters INTO NAME resource VALUE amount

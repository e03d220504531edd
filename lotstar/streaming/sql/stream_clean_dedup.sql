-- The keys only: which row of a grain is kept depends on the order of arrival.
SELECT DISTINCT production_date, batch_number, plant_name, sku_code, shift, line_number FROM $cleaned_extract

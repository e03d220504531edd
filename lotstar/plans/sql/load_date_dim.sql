SELECT *, false AS inserted FROM dw_date
UNION ALL
SELECT DISTINCT date_id, production_date, day(production_date)::INT, week(production_date)::INT,
    month(production_date)::INT, quarter(production_date)::INT, year(production_date)::INT,
    CASE WHEN month(production_date) IN (12, 1, 2) THEN 'Winter'
         WHEN month(production_date) <= 5 THEN 'Spring'
         WHEN month(production_date) <= 8 THEN 'Summer'
         ELSE 'Autumn' END,
    true
FROM $cleaned_extract ANTI JOIN dw_date USING (date_id)

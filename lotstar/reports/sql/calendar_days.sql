SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date
FROM dw_date WHERE full_date <> DATE '2000-01-01'

SELECT plant_name, lag(received_at) OVER (PARTITION BY plant_name ORDER BY received_at) AS silent_from,
    received_at AS resumed_at, count(*) AS backlog_rows
FROM $cleaned_extract SEMI JOIN dw_plant USING (plant_name)
WHERE plant_name <> 'Unknown Plant'
GROUP BY plant_name, received_at
QUALIFY resumed_at > silent_from + INTERVAL 48 HOUR

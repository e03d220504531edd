SELECT full_date,
    (row_number() OVER (ORDER BY full_date) - 1)::INT AS day_index,
    percent_rank() OVER (ORDER BY full_date) AS trend,
    1 + 0.07 * sin(2 * pi() * dayofyear(full_date) / 365.25) AS season_factor,
    count(season) > 0 AS in_dimension,
    count(batch_id) AS facts,
    coalesce(sum(units_produced), 0)::BIGINT AS units_produced
FROM $calendar_days LEFT JOIN dw_date USING (full_date) LEFT JOIN dw_fact USING (date_id)
GROUP BY full_date

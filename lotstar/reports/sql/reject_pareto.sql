SELECT *, row_number() OVER worst_first::INT AS position,
    units_rejected / sum(units_rejected) OVER plant AS share,
    sum(units_rejected) OVER worst_first / sum(units_rejected) OVER plant AS cumulative_share,
    5 * (sum(units_rejected) OVER worst_first - units_rejected) < 4 * sum(units_rejected) OVER plant AS vital_few
FROM (SELECT plant_id, product_id, sum(units_rejected)::BIGINT AS units_rejected FROM dw_fact GROUP BY ALL)
WHERE units_rejected > 0
WINDOW plant AS (PARTITION BY plant_id),
    worst_first AS (PARTITION BY plant_id ORDER BY units_rejected DESC, product_id)

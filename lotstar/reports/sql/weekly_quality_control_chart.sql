WITH scored AS (SELECT * FROM $dated_facts WHERE quality_test_score > 0),
plants AS (
    SELECT plant_id, avg(quality_test_score) AS centre, stddev_samp(quality_test_score) AS deviation
    FROM scored GROUP BY ALL
),
weeks AS (
    SELECT plant_id, full_date - (isodow(full_date) - 1)::INT AS week_start,
        count(*) AS facts, avg(quality_test_score) AS mean_quality
    FROM scored GROUP BY ALL
)
SELECT weeks.*, centre,
    centre - 3 * deviation / sqrt(facts) AS lower_limit, centre + 3 * deviation / sqrt(facts) AS upper_limit,
    CASE WHEN mean_quality < lower_limit THEN 'low'
         WHEN mean_quality > upper_limit THEN 'high'
         ELSE 'none' END AS signal
FROM weeks JOIN plants USING (plant_id)

-- Scores are counted in whole ten-thousandths of a point. Each step holds the moments of the values still kept.
WITH RECURSIVE scores AS MATERIALIZED (
    SELECT product_id, (quality_test_score * 10000)::HUGEINT AS x FROM dw_fact WHERE quality_test_score > 0
),
steps AS (
    SELECT product_id, 0 AS step, count(*) AS facts, count(*) AS n, sum(x) AS total, sum(x * x) AS squares,
        min(x) AS low, max(x) AS high
    FROM scores GROUP BY product_id
    UNION ALL
    SELECT product_id, step + 1, facts, count(*), sum(x), sum(x * x), min(x), max(x)
    FROM steps JOIN scores USING (product_id)
    WHERE x BETWEEN low AND high AND (n * x - total) * (n * x - total) <= 9 * (n * squares - total * total)
    GROUP BY product_id, step, facts, n
    HAVING count(*) < n
)
SELECT product_id, facts, n AS kept, step AS rounds, total / n / 10000 AS centre,
    centre - 3 * sqrt(n * squares - total * total) / n / 10000 AS lower_limit,
    centre + 3 * sqrt(n * squares - total * total) / n / 10000 AS upper_limit
FROM steps
QUALIFY step = max(step) OVER (PARTITION BY product_id)

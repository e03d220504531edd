-- Every column but the surrogate id, whose values carry no meaning.
WITH offered AS (
    SELECT DISTINCT batch_number, shift, line_number, true AS inserted
    FROM $cleaned_extract
    WHERE length(batch_number) <= 80 AND length(shift) <= 20 AND length(line_number) <= 50
)
SELECT *, count(*) FILTER (inserted) OVER member AS variants
FROM (SELECT * FROM offered UNION ALL SELECT * EXCLUDE (batch_id), false FROM dw_batch)
WINDOW member AS (PARTITION BY batch_number)
QUALIFY row_number() OVER (member ORDER BY inserted, shift, line_number) = 1

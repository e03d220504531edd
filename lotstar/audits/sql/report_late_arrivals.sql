WITH lags AS (
    SELECT date_trunc('month', made_on)::DATE AS month, received_at, (received_at::DATE - made_on)::INT AS lag
    FROM $dated_extract WHERE made_on IS NOT NULL
)
SELECT month, count(*) AS row_count,
    count(*) FILTER (lag > 1) AS late_rows,
    count(*) FILTER (date_trunc('month', received_at) > month) AS next_month_rows,
    list_sort(list(lag))[(count(*) + 1) // 2] AS median_lag,
    list_sort(list(lag))[(99 * count(*) + 99) // 100] AS p99_lag,
    max(lag) AS max_lag
FROM lags
GROUP BY month

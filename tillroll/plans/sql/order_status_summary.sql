-- Exact sums, typed as decimal(28,2).
SELECT * REPLACE (CAST(revenue_usd AS DECIMAL(28, 2)) AS revenue_usd) FROM (
WITH m AS ({merged})
SELECT order_status, CAST(count(*) AS BIGINT) AS line_items, sum(original_final_price) AS revenue_usd
FROM m GROUP BY order_status
)

-- Exact sums, typed as decimal(28,2).
SELECT * REPLACE (CAST(revenue_gbp AS DECIMAL(28, 2)) AS revenue_gbp) FROM (
WITH o AS ({orders}), u AS ({users})
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, u.customer_segment,
       CAST(count(*) AS BIGINT) AS line_items, CAST(count(DISTINCT o.user_master_id) AS BIGINT) AS users,
       sum(o.final_price_gbp) AS revenue_gbp
FROM o LEFT JOIN u ON o.user_master_id = u.user_master_id
GROUP BY 1, 2
)

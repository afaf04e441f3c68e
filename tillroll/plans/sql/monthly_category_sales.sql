-- Exact sums, typed as decimal(28,2).
SELECT * REPLACE (CAST(revenue_gbp AS DECIMAL(28, 2)) AS revenue_gbp) FROM (
WITH o AS ({orders})
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, product_category,
       CAST(count(*) AS BIGINT) AS line_items, sum(final_price_gbp) AS revenue_gbp,
       avg(CAST(discount_percentage AS DOUBLE)) AS avg_discount_pct
FROM o GROUP BY 1, 2
)

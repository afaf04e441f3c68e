-- Exact sums, typed as decimal(28,2).
SELECT * REPLACE (CAST(revenue_usd AS DECIMAL(28, 2)) AS revenue_usd, CAST(revenue_gbp AS DECIMAL(28, 2)) AS revenue_gbp, CAST(discount_gbp AS DECIMAL(28, 2)) AS discount_gbp) FROM (
WITH o AS ({orders})
SELECT order_date, CAST(count(*) AS BIGINT) AS line_items, CAST(count(DISTINCT user_master_id) AS BIGINT) AS users,
       sum(original_final_price) AS revenue_usd, sum(final_price_gbp) AS revenue_gbp, sum(discount_amount_gbp) AS discount_gbp
FROM o GROUP BY order_date
)

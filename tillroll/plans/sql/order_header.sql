-- Exact sums, typed as decimal(28,2).
SELECT * REPLACE (CAST(total_price_usd AS DECIMAL(28, 2)) AS total_price_usd, CAST(total_final_usd AS DECIMAL(28, 2)) AS total_final_usd, CAST(total_final_gbp AS DECIMAL(28, 2)) AS total_final_gbp) FROM (
WITH o AS ({orders})
SELECT user_master_id, order_date, CAST(count(*) AS BIGINT) AS line_items,
       CAST(count(DISTINCT product_master_id) AS BIGINT) AS distinct_products,
       sum(original_price) AS total_price_usd, sum(original_final_price) AS total_final_usd,
       sum(final_price_gbp) AS total_final_gbp,
       coalesce(list_sort(list(DISTINCT payment_method) FILTER (WHERE payment_method IS NOT NULL)), []) AS payment_methods
FROM o GROUP BY 1, 2
)

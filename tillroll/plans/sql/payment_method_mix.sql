-- Exact sums, typed as decimal(28,2).
SELECT * REPLACE (CAST(revenue_gbp AS DECIMAL(28, 2)) AS revenue_gbp) FROM (
WITH o AS ({orders})
SELECT payment_method, CAST(count(*) AS BIGINT) AS line_items, sum(final_price_gbp) AS revenue_gbp,
       count(*) / (SELECT count(*) FROM o) AS share
FROM o GROUP BY payment_method
)

-- Exact sums, typed as decimal(28,2).
SELECT * REPLACE (CAST(revenue_gbp AS DECIMAL(28, 2)) AS revenue_gbp) FROM (
WITH o AS ({orders}),
p AS (SELECT product_category, product_master_id, sum(final_price_gbp) AS revenue_gbp,
             CAST(count(*) AS BIGINT) AS line_items
      FROM o GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_category
                                   ORDER BY revenue_gbp DESC NULLS LAST, product_master_id ASC) AS rank FROM p)
SELECT product_category, CAST(rank AS INTEGER) AS rank, product_master_id, revenue_gbp, line_items FROM r WHERE rank <= 10
)

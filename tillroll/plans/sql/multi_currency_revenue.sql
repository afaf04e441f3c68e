-- Exact sums, typed as decimal(28,2).
SELECT * REPLACE (CAST(revenue AS DECIMAL(28, 2)) AS revenue) FROM (
WITH stg AS ({staging}), iv AS ({intervals}),
cur AS (SELECT DISTINCT currency_to AS currency FROM exchange_rates WHERE currency_from = 'USD' AND currency_to IS NOT NULL),
rows AS (SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS order_month, purchase_date,
                CAST(CAST(final_price AS VARCHAR) AS DECIMAL(18, 2)) AS usd FROM stg WHERE purchase_date IS NOT NULL),
months AS (SELECT order_month, count(*) AS line_items FROM rows GROUP BY 1),
conv AS (SELECT r.order_month, i.currency_to AS currency, count(*) AS converted_items,
                sum(CAST(r.usd * CAST(CAST(i.rate AS VARCHAR) AS DECIMAL(19, 12)) AS DECIMAL(18, 2))) AS revenue
         FROM rows r JOIN iv i ON i.currency_from = 'USD' AND r.purchase_date >= i.valid_from
              AND (i.valid_to IS NULL OR r.purchase_date < i.valid_to)
         GROUP BY 1, 2)
SELECT m.order_month, c.currency, CAST(m.line_items AS BIGINT) AS line_items,
       CAST(coalesce(v.converted_items, 0) AS BIGINT) AS converted_items, v.revenue
FROM months m CROSS JOIN cur c LEFT JOIN conv v ON v.order_month = m.order_month AND v.currency = c.currency
)

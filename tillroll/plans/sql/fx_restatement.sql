-- Exact sums, typed as decimal(28,2).
SELECT * REPLACE (CAST(latest_gbp AS DECIMAL(28, 2)) AS latest_gbp, CAST(asof_gbp AS DECIMAL(28, 2)) AS asof_gbp, CAST(difference AS DECIMAL(28, 2)) AS difference) FROM (
WITH stg AS ({staging}), iv AS ({intervals}),
rate AS (SELECT CAST(CAST(rate AS VARCHAR) AS DECIMAL(19, 12)) AS r FROM exchange_rates
         WHERE currency_from = 'USD' AND currency_to = 'GBP' AND rate IS NOT NULL AND effective_date IS NOT NULL
         ORDER BY effective_date DESC, rate DESC LIMIT 1),
rows AS (SELECT CAST(date_trunc('month', s.purchase_date) AS DATE) AS order_month,
                CAST(CAST(s.final_price AS VARCHAR) AS DECIMAL(18, 2)) AS usd, i.rate
         FROM stg s LEFT JOIN iv i ON i.currency_from = 'USD' AND i.currency_to = 'GBP'
              AND s.purchase_date >= i.valid_from AND (i.valid_to IS NULL OR s.purchase_date < i.valid_to)
         WHERE s.purchase_date IS NOT NULL)
SELECT order_month, CAST(count(*) AS BIGINT) AS line_items,
       sum(CAST(usd * (SELECT r FROM rate) AS DECIMAL(18, 2))) AS latest_gbp,
       sum(CASE WHEN rate IS NOT NULL THEN CAST(usd * CAST(CAST(rate AS VARCHAR) AS DECIMAL(19, 12)) AS DECIMAL(18, 2)) END)
           AS asof_gbp,
       CAST(count_if(rate IS NULL) AS BIGINT) AS unconverted,
       sum(CAST(usd * (SELECT r FROM rate) AS DECIMAL(18, 2)))
         - sum(CASE WHEN rate IS NOT NULL THEN CAST(usd * CAST(CAST(rate AS VARCHAR) AS DECIMAL(19, 12)) AS DECIMAL(18, 2)) END)
           AS difference
FROM rows GROUP BY 1
)

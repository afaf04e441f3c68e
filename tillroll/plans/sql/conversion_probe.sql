WITH rate AS (
    SELECT rate FROM exchange_rates
    WHERE currency_from = 'USD' AND currency_to = 'GBP' AND rate IS NOT NULL AND effective_date IS NOT NULL
    ORDER BY effective_date DESC, rate DESC LIMIT 1
)
SELECT 'USD' AS from_currency, 'GBP' AS to_currency, CAST(100 AS DECIMAL(18, 2)) AS amount_usd,
       CAST(100 * CAST(CAST((SELECT rate FROM rate) AS VARCHAR) AS DECIMAL(19, 12)) AS DECIMAL(18, 2)) AS amount_gbp,
       (SELECT rate FROM rate) AS rate_used

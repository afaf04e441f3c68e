WITH per_day AS (
    SELECT currency_from, currency_to, effective_date, max(rate) AS rate FROM exchange_rates
    WHERE currency_from IS NOT NULL AND currency_to IS NOT NULL AND rate IS NOT NULL AND effective_date IS NOT NULL
    GROUP BY ALL
)
SELECT currency_from, currency_to, effective_date AS valid_from,
       lead(effective_date) OVER (PARTITION BY currency_from, currency_to ORDER BY effective_date) AS valid_to, rate
FROM per_day

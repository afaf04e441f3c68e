SELECT currency_from, currency_to, rate, effective_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY currency_from, currency_to
                                 ORDER BY effective_date DESC, rate DESC) AS rn
    FROM exchange_rates
    WHERE currency_from IS NOT NULL AND currency_to IS NOT NULL AND rate IS NOT NULL
      AND effective_date IS NOT NULL
) WHERE rn = 1

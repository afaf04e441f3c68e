SELECT currency_from, currency_to, effective_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT rate) AS BIGINT) AS distinct_rates, min(rate) AS min_rate, max(rate) AS max_rate
FROM exchange_rates
WHERE currency_from IS NOT NULL AND currency_to IS NOT NULL AND effective_date IS NOT NULL
GROUP BY ALL HAVING count(*) > 1

WITH stg AS ({staging}), iv AS ({intervals})
SELECT s.transaction_id, s.purchase_date, 'GBP' AS currency, i.rate, i.valid_from AS rate_date,
       CAST(CAST(s.final_price AS VARCHAR) AS DECIMAL(18, 2)) AS final_price_usd,
       CAST(CAST(CAST(s.final_price AS VARCHAR) AS DECIMAL(18, 2)) * CAST(CAST(i.rate AS VARCHAR) AS DECIMAL(19, 12))
            AS DECIMAL(18, 2)) AS final_price_converted
FROM stg s LEFT JOIN iv i ON i.currency_from = 'USD' AND i.currency_to = 'GBP' AND s.purchase_date >= i.valid_from
     AND (i.valid_to IS NULL OR s.purchase_date < i.valid_to)

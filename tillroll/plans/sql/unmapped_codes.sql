WITH kept AS (
    SELECT * FROM raw_transactions
    WHERE USER_ID IS NOT NULL AND PRODUCT_ID IS NOT NULL AND PURCHASE_DATE IS NOT NULL
      AND PRICE_RS IS NOT NULL AND FINAL_PRICE_RS IS NOT NULL
),
pm AS (
    SELECT PAYMENT_METHOD AS raw_value,
           CASE PAYMENT_METHOD WHEN 'Cash on Delivery' THEN 'CASH_ON_DELIVERY' WHEN 'Credit Card' THEN 'CREDIT_CARD'
                WHEN 'Debit Card' THEN 'DEBIT_CARD' WHEN 'Net Banking' THEN 'NET_BANKING' WHEN 'UPI' THEN 'UPI'
                ELSE trim(upper(PAYMENT_METHOD), ' ') END AS mapped_value
    FROM kept WHERE PAYMENT_METHOD IS NOT NULL
)
SELECT 'category' AS column_name, CATEGORY AS raw_value, 'OTHER' AS mapped_value, CAST(count(*) AS BIGINT) AS rows
FROM kept
WHERE CATEGORY IS NULL OR CATEGORY NOT IN ('Beauty', 'Books', 'Clothing', 'Electronics', 'Home & Kitchen', 'Sports', 'Toys')
GROUP BY CATEGORY
UNION ALL
SELECT 'payment_method', raw_value, mapped_value, CAST(count(*) AS BIGINT)
FROM pm WHERE mapped_value NOT IN ('CASH_ON_DELIVERY', 'CREDIT_CARD', 'DEBIT_CARD', 'NET_BANKING', 'UPI')
GROUP BY raw_value, mapped_value

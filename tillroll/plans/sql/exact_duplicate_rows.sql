SELECT USER_ID, PRODUCT_ID, PURCHASE_DATE, CATEGORY, PRICE_RS, DISCOUNT, FINAL_PRICE_RS, PAYMENT_METHOD, LOADED_AT,
       CAST(count(*) AS BIGINT) AS copies
FROM raw_transactions GROUP BY ALL HAVING count(*) > 1

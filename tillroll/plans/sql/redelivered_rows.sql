SELECT USER_ID, PRODUCT_ID, PURCHASE_DATE, CATEGORY, PRICE_RS, DISCOUNT, FINAL_PRICE_RS, PAYMENT_METHOD,
       CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT LOADED_AT) AS BIGINT) AS loads,
       min(LOADED_AT) AS first_loaded_at, max(LOADED_AT) AS last_loaded_at
FROM raw_transactions
GROUP BY USER_ID, PRODUCT_ID, PURCHASE_DATE, CATEGORY, PRICE_RS, DISCOUNT, FINAL_PRICE_RS, PAYMENT_METHOD
HAVING count(DISTINCT LOADED_AT) > 1

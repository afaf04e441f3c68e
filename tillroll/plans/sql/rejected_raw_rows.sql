SELECT *, concat_ws(',',
    CASE WHEN USER_ID IS NULL THEN 'USER_ID' END, CASE WHEN PRODUCT_ID IS NULL THEN 'PRODUCT_ID' END,
    CASE WHEN PURCHASE_DATE IS NULL THEN 'PURCHASE_DATE' END, CASE WHEN PRICE_RS IS NULL THEN 'PRICE_RS' END,
    CASE WHEN FINAL_PRICE_RS IS NULL THEN 'FINAL_PRICE_RS' END) AS missing
FROM raw_transactions
WHERE USER_ID IS NULL OR PRODUCT_ID IS NULL OR PURCHASE_DATE IS NULL OR PRICE_RS IS NULL OR FINAL_PRICE_RS IS NULL

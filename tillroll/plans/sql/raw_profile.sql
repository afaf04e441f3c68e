SELECT 'USER_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(USER_ID) AS BIGINT) AS nulls,
       CAST(count(DISTINCT USER_ID) AS BIGINT) AS distinct_values, CAST(count_if(trim(USER_ID, ' ') = '') AS BIGINT) AS blank_values, CAST(count_if(trim(USER_ID, ' ') <> USER_ID) AS BIGINT) AS padded_values
FROM raw_transactions
UNION ALL
SELECT 'PRODUCT_ID' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(PRODUCT_ID) AS BIGINT) AS nulls,
       CAST(count(DISTINCT PRODUCT_ID) AS BIGINT) AS distinct_values, CAST(count_if(trim(PRODUCT_ID, ' ') = '') AS BIGINT) AS blank_values, CAST(count_if(trim(PRODUCT_ID, ' ') <> PRODUCT_ID) AS BIGINT) AS padded_values
FROM raw_transactions
UNION ALL
SELECT 'PURCHASE_DATE' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(PURCHASE_DATE) AS BIGINT) AS nulls,
       CAST(count(DISTINCT PURCHASE_DATE) AS BIGINT) AS distinct_values, CAST(count_if(trim(PURCHASE_DATE, ' ') = '') AS BIGINT) AS blank_values, CAST(count_if(trim(PURCHASE_DATE, ' ') <> PURCHASE_DATE) AS BIGINT) AS padded_values
FROM raw_transactions
UNION ALL
SELECT 'CATEGORY' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(CATEGORY) AS BIGINT) AS nulls,
       CAST(count(DISTINCT CATEGORY) AS BIGINT) AS distinct_values, CAST(count_if(trim(CATEGORY, ' ') = '') AS BIGINT) AS blank_values, CAST(count_if(trim(CATEGORY, ' ') <> CATEGORY) AS BIGINT) AS padded_values
FROM raw_transactions
UNION ALL
SELECT 'PRICE_RS' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(PRICE_RS) AS BIGINT) AS nulls,
       CAST(count(DISTINCT PRICE_RS) AS BIGINT) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS BIGINT) AS padded_values
FROM raw_transactions
UNION ALL
SELECT 'DISCOUNT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(DISCOUNT) AS BIGINT) AS nulls,
       CAST(count(DISTINCT DISCOUNT) AS BIGINT) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS BIGINT) AS padded_values
FROM raw_transactions
UNION ALL
SELECT 'FINAL_PRICE_RS' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(FINAL_PRICE_RS) AS BIGINT) AS nulls,
       CAST(count(DISTINCT FINAL_PRICE_RS) AS BIGINT) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS BIGINT) AS padded_values
FROM raw_transactions
UNION ALL
SELECT 'PAYMENT_METHOD' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(PAYMENT_METHOD) AS BIGINT) AS nulls,
       CAST(count(DISTINCT PAYMENT_METHOD) AS BIGINT) AS distinct_values, CAST(count_if(trim(PAYMENT_METHOD, ' ') = '') AS BIGINT) AS blank_values, CAST(count_if(trim(PAYMENT_METHOD, ' ') <> PAYMENT_METHOD) AS BIGINT) AS padded_values
FROM raw_transactions
UNION ALL
SELECT 'LOADED_AT' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(LOADED_AT) AS BIGINT) AS nulls,
       CAST(count(DISTINCT LOADED_AT) AS BIGINT) AS distinct_values, CAST(NULL AS BIGINT) AS blank_values, CAST(NULL AS BIGINT) AS padded_values
FROM raw_transactions

WITH stg AS (SELECT *, CASE WHEN regexp_full_match(PURCHASE_DATE, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(PURCHASE_DATE, '%d-%m-%Y') AS DATE) END AS d FROM raw_transactions
             WHERE USER_ID IS NOT NULL AND PRODUCT_ID IS NOT NULL AND PURCHASE_DATE IS NOT NULL
               AND PRICE_RS IS NOT NULL AND FINAL_PRICE_RS IS NOT NULL)
SELECT PURCHASE_DATE AS purchase_date_text, CAST(count(*) AS BIGINT) AS rows, min(LOADED_AT) AS first_loaded_at
FROM stg WHERE d IS NULL GROUP BY 1

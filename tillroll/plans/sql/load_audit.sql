WITH r AS (
    SELECT *,
           (USER_ID IS NOT NULL AND PRODUCT_ID IS NOT NULL AND PURCHASE_DATE IS NOT NULL
            AND PRICE_RS IS NOT NULL AND FINAL_PRICE_RS IS NOT NULL) AS ok,
           CASE WHEN regexp_full_match(PURCHASE_DATE, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN CAST(try_strptime(PURCHASE_DATE, '%d-%m-%Y') AS DATE) END AS d
    FROM raw_transactions
),
distinct_rows AS (SELECT LOADED_AT, count(*) AS n FROM (SELECT DISTINCT * FROM raw_transactions) GROUP BY 1)
SELECT r.LOADED_AT AS loaded_at, CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count_if(NOT ok) AS BIGINT) AS rejected_rows, CAST(count_if(ok) AS BIGINT) AS staged_rows,
       CAST(count_if(ok AND d IS NOT NULL AND date_diff('day', d, CAST(r.LOADED_AT AS DATE)) > 1) AS BIGINT) AS late_rows,
       CAST(count_if(ok AND d IS NULL) AS BIGINT) AS unparsed_dates,
       CAST(count(*) - any_value(dr.n) AS BIGINT) AS repeated_rows
FROM r JOIN distinct_rows dr ON r.LOADED_AT = dr.LOADED_AT
GROUP BY r.LOADED_AT

SELECT
    md5(USER_ID || '-' || PRODUCT_ID || '-' || PURCHASE_DATE || '-'
        || CAST(CAST(CAST(FINAL_PRICE_RS AS VARCHAR) AS DECIMAL(38, 2)) AS VARCHAR)) AS transaction_id,
    trim(upper(USER_ID), ' ') AS user_id,
    trim(upper(PRODUCT_ID), ' ') AS product_id,
    CASE CATEGORY
        WHEN 'Beauty' THEN 'BEAUTY' WHEN 'Books' THEN 'BOOKS' WHEN 'Clothing' THEN 'CLOTHING'
        WHEN 'Electronics' THEN 'ELECTRONICS' WHEN 'Home & Kitchen' THEN 'HOME_AND_KITCHEN'
        WHEN 'Sports' THEN 'SPORTS' WHEN 'Toys' THEN 'TOYS' ELSE 'OTHER' END AS category,
    CASE WHEN regexp_full_match(PURCHASE_DATE, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
        THEN CAST(try_strptime(PURCHASE_DATE, '%d-%m-%Y') AS DATE) END AS purchase_date,
    CASE PAYMENT_METHOD
        WHEN 'Cash on Delivery' THEN 'CASH_ON_DELIVERY' WHEN 'Credit Card' THEN 'CREDIT_CARD'
        WHEN 'Debit Card' THEN 'DEBIT_CARD' WHEN 'Net Banking' THEN 'NET_BANKING' WHEN 'UPI' THEN 'UPI'
        ELSE trim(upper(PAYMENT_METHOD), ' ') END AS payment_method,
    PRICE_RS AS price,
    DISCOUNT AS discount_percentage,
    FINAL_PRICE_RS AS final_price,
    CAST(LOADED_AT AS TIMESTAMP) AS loaded_at,
    {run_ts} AS dbt_processed_at
FROM raw_transactions
WHERE USER_ID IS NOT NULL AND PRODUCT_ID IS NOT NULL AND PURCHASE_DATE IS NOT NULL
  AND PRICE_RS IS NOT NULL AND FINAL_PRICE_RS IS NOT NULL

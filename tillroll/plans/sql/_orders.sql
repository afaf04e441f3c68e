WITH stg AS ({staging}),
products AS (SELECT DISTINCT product_id, category FROM stg),
rate AS (
    SELECT CAST(CAST(rate AS VARCHAR) AS DECIMAL(19, 12)) AS r
    FROM exchange_rates
    WHERE currency_from = 'USD' AND currency_to = 'GBP' AND rate IS NOT NULL AND effective_date IS NOT NULL
    ORDER BY effective_date DESC, rate DESC LIMIT 1
),
rows AS (
    SELECT s.*, p.category AS product_category,
           CAST(CAST(s.price AS VARCHAR) AS DECIMAL(18, 2)) AS usd_price,
           CAST(CAST(s.final_price AS VARCHAR) AS DECIMAL(18, 2)) AS usd_final,
           (SELECT r FROM rate) AS r
    FROM stg s JOIN products p ON s.product_id = p.product_id
)
SELECT md5(transaction_id) AS order_master_id, transaction_id AS source_transaction_id,
       md5(user_id) AS user_master_id, md5(product_id) AS product_master_id, purchase_date AS order_date,
       payment_method, product_category, usd_price AS original_price, usd_final AS original_final_price,
       CAST(discount_percentage AS DECIMAL(5, 2)) AS discount_percentage,
       CAST(usd_price * r AS DECIMAL(18, 2)) AS price_gbp,
       CAST(usd_final * r AS DECIMAL(18, 2)) AS final_price_gbp,
       CAST(CAST(usd_price * r AS DECIMAL(18, 2)) - CAST(usd_final * r AS DECIMAL(18, 2)) AS DECIMAL(18, 2))
           AS discount_amount_gbp,
       'GBP' AS reporting_currency, 'COMPLETED' AS order_status, 'RAW_ECOMMERCE_DATA' AS source_system,
       loaded_at AS source_loaded_at, {run_ts} AS dbt_processed_at, {run_ts} AS dbt_updated_at
FROM rows

WITH stg AS ({staging}),
agg AS (
    SELECT product_id, category,
           CAST(count(DISTINCT transaction_id) AS BIGINT) AS times_sold,
           CAST(count(DISTINCT user_id) AS BIGINT) AS unique_customers,
           CAST(sum(CAST(CAST(price AS VARCHAR) AS DECIMAL(18, 2))) * 100 AS HUGEINT) AS price_units,
           count(price) AS n_price,
           sum(discount_percentage) AS discount_sum,
           count(discount_percentage) AS n_discount,
           min(purchase_date) AS first_sold_date,
           max(purchase_date) AS last_sold_date
    FROM stg GROUP BY product_id, category
),
means AS (
    SELECT *,
           sign(price_units) * ((2 * abs(price_units) + n_price) // (2 * n_price)) AS mean_price_units,
           CASE WHEN n_discount > 0
                THEN sign(discount_sum) * ((200 * abs(discount_sum) + n_discount) // (2 * n_discount)) END
               AS mean_discount_hundredths
    FROM agg
)
SELECT md5(product_id) AS product_master_id, product_id AS source_product_id, category, times_sold,
       unique_customers,
       CAST(CAST(mean_price_units AS DECIMAL(38, 0)) / 100 AS DECIMAL(18, 2)) AS avg_price,
       CAST(coalesce(sign(mean_discount_hundredths)
            * ((2 * abs(mean_discount_hundredths) + 100) // 200), 0) AS DECIMAL(38, 0)) AS avg_discount_pct,
       first_sold_date, last_sold_date, 'RAW_ECOMMERCE_DATA' AS source_system, {run_ts} AS dbt_valid_from,
       CAST(NULL AS TIMESTAMP) AS dbt_valid_to, true AS is_current
FROM means

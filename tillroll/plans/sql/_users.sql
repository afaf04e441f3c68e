WITH stg AS ({staging}),
agg AS (
    SELECT user_id,
           min(purchase_date) AS first_purchase_date,
           max(purchase_date) AS last_purchase_date,
           CAST(count(DISTINCT transaction_id) AS BIGINT) AS total_orders,
           sum(CAST(CAST(final_price AS VARCHAR) AS DECIMAL(18, 2))) AS value_cents,
           max(loaded_at) AS last_loaded_at
    FROM stg GROUP BY user_id
)
SELECT md5(user_id) AS user_master_id, user_id AS source_user_id, first_purchase_date, last_purchase_date,
       total_orders, CAST(value_cents AS DOUBLE) AS lifetime_value,
       CASE WHEN total_orders >= 10 THEN 'VIP' WHEN total_orders >= 5 THEN 'LOYAL'
            WHEN total_orders >= 2 THEN 'REPEAT' ELSE 'NEW' END AS customer_segment,
       'RAW_ECOMMERCE_DATA' AS source_system, last_loaded_at, {run_ts} AS dbt_valid_from,
       CAST(NULL AS TIMESTAMP) AS dbt_valid_to, true AS is_current, false AS is_deleted,
       CAST(NULL AS TIMESTAMP) AS deleted_at, CAST(NULL AS VARCHAR) AS deleted_reason
FROM agg

SELECT DISTINCT update_id,
       md5(src_user_id || '-' || src_product_id || '-' || src_purchase_date || '-'
           || CAST(CAST(CAST(src_final_price AS VARCHAR) AS DECIMAL(38, 2)) AS VARCHAR)) AS transaction_key,
       order_status AS raw_status,
       CASE WHEN trim(upper(order_status), ' ') IN ('PENDING', 'COMPLETED', 'CANCELLED', 'REFUNDED')
            THEN trim(upper(order_status), ' ') END AS status,
       final_price, CAST(status_at AS TIMESTAMP) AS status_at, CAST(loaded_at AS TIMESTAMP) AS loaded_at
FROM order_status_updates

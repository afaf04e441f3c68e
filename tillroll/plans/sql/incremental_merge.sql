WITH m AS ({merged})
SELECT order_master_id, source_transaction_id, order_status, original_final_price, dbt_updated_at FROM m

WITH o AS ({orders}),
r AS (SELECT DISTINCT request_id, user_id FROM deletion_requests WHERE requested_at <= {run_ts}),
d AS (SELECT DISTINCT md5(trim(upper(user_id), ' ')) AS k FROM r)
SELECT order_master_id, source_transaction_id, user_master_id, order_date, final_price_gbp
FROM o WHERE user_master_id IS NULL OR user_master_id NOT IN (SELECT k FROM d)

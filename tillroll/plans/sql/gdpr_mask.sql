WITH u AS ({users}),
r AS (
    SELECT trim(upper(user_id), ' ') AS source_user_id, min({'at': CAST(requested_at AS TIMESTAMP), 'id': request_id, 'reason': reason}) AS r
    FROM deletion_requests WHERE requested_at <= {run_ts} GROUP BY 1),
o AS (SELECT user_master_id, count(*) AS order_rows FROM ({orders}) GROUP BY 1),
m AS (SELECT u.*, r.r, coalesce('ERASED-' || r.r.id, u.source_user_id) AS masked FROM u LEFT JOIN r USING (source_user_id))
SELECT md5(masked) AS user_master_id, masked AS source_user_id, total_orders, lifetime_value, r IS NOT NULL AS is_deleted,
       r.at AS deleted_at, r.reason AS deleted_reason, CAST(coalesce(order_rows, 0) AS BIGINT) AS order_rows
FROM m LEFT JOIN o USING (user_master_id)

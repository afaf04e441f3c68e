WITH stg AS ({staging}),
eu AS (SELECT DISTINCT user_id FROM stg WHERE loaded_at <= TIMESTAMP '2024-01-01 00:00:00'),
ep AS (SELECT DISTINCT product_id FROM stg WHERE loaded_at <= TIMESTAMP '2024-01-01 00:00:00')
SELECT s.transaction_id AS source_transaction_id, md5(s.user_id) AS user_master_id, md5(s.product_id) AS product_master_id,
       eu.user_id IS NULL AS user_repaired, ep.product_id IS NULL AS product_repaired
FROM stg s LEFT JOIN eu ON s.user_id = eu.user_id LEFT JOIN ep ON s.product_id = ep.product_id

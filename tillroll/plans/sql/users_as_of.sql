WITH stg AS ({staging}),
a AS (SELECT user_id, count(DISTINCT transaction_id) AS n,
             sum(CAST(CAST(final_price AS VARCHAR) AS DECIMAL(18, 2))) AS v
      FROM stg WHERE loaded_at <= TIMESTAMP '2024-01-01 00:00:00' GROUP BY user_id)
SELECT user_id AS source_user_id, CAST(n AS BIGINT) AS total_orders, CAST(v AS DOUBLE) AS lifetime_value,
       CASE WHEN n >= 10 THEN 'VIP' WHEN n >= 5 THEN 'LOYAL' WHEN n >= 2 THEN 'REPEAT' ELSE 'NEW' END AS customer_segment
FROM a

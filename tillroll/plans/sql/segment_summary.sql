WITH stg AS ({staging}),
users AS (
    SELECT user_id, count(DISTINCT transaction_id) AS n,
           sum(CAST(CAST(final_price AS VARCHAR) AS DECIMAL(18, 2))) AS value_cents
    FROM stg GROUP BY user_id
)
SELECT CASE WHEN n >= 10 THEN 'VIP' WHEN n >= 5 THEN 'LOYAL' WHEN n >= 2 THEN 'REPEAT' ELSE 'NEW' END
           AS customer_segment,
       CAST(count(*) AS BIGINT) AS users,
       CAST(sum(value_cents) AS DOUBLE) AS lifetime_value
FROM users GROUP BY 1

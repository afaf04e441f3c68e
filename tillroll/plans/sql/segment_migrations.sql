WITH h AS (WITH x AS ({scd2_users}) SELECT * FROM x),
m AS (SELECT source_user_id, valid_from, lag(customer_segment) OVER (PARTITION BY source_user_id ORDER BY valid_from) AS f,
             customer_segment AS t FROM h)
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS migration_month, f AS from_segment, t AS to_segment,
       CAST(count(DISTINCT source_user_id) AS BIGINT) AS users
FROM m WHERE f IS NOT NULL GROUP BY 1, 2, 3

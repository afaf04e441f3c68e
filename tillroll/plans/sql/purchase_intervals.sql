WITH stg AS ({staging}),
days AS (SELECT DISTINCT user_id, purchase_date FROM stg WHERE purchase_date IS NOT NULL),
gaps AS (SELECT user_id, purchase_date,
                date_diff('day', lag(purchase_date) OVER (PARTITION BY user_id ORDER BY purchase_date), purchase_date) AS gap
         FROM days)
SELECT user_id AS source_user_id, CAST(count(*) AS BIGINT) AS purchase_days,
       date_diff('day', min(purchase_date), max(purchase_date)) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY user_id HAVING count(*) >= 2

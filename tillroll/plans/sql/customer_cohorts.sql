-- Exact sums, typed as decimal(28,2).
SELECT * REPLACE (CAST(revenue_usd AS DECIMAL(28, 2)) AS revenue_usd) FROM (
WITH stg AS ({staging}),
first AS (SELECT user_id, CAST(date_trunc('month', min(purchase_date)) AS DATE) AS cohort_month
          FROM stg GROUP BY user_id HAVING min(purchase_date) IS NOT NULL),
rows AS (SELECT s.user_id, f.cohort_month, CAST(date_trunc('month', s.purchase_date) AS DATE) AS m,
                CAST(CAST(s.final_price AS VARCHAR) AS DECIMAL(18, 2)) AS usd
         FROM stg s JOIN first f ON s.user_id = f.user_id WHERE s.purchase_date IS NOT NULL)
SELECT cohort_month,
       CAST((year(m) - year(cohort_month)) * 12 + month(m) - month(cohort_month) AS INTEGER) AS month_offset,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users, sum(usd) AS revenue_usd
FROM rows GROUP BY 1, 2
)

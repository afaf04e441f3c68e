WITH stg AS ({staging}),
d AS (SELECT CAST(loaded_at AS DATE) AS metric_date, count(*) AS row_count, count(DISTINCT user_id) AS distinct_users,
             sum(CAST(CAST(final_price AS VARCHAR) AS DECIMAL(18, 2))) AS revenue_usd,
             count_if(purchase_date IS NULL) / count(*) AS np, count_if(payment_method IS NULL) / count(*) AS nm
      FROM stg GROUP BY 1)
SELECT metric_date, 'row_count' AS metric_name, CAST(row_count AS DOUBLE) AS metric_value FROM d
UNION ALL SELECT metric_date, 'distinct_users', CAST(distinct_users AS DOUBLE) FROM d
UNION ALL SELECT metric_date, 'revenue_usd', CAST(revenue_usd AS DOUBLE) FROM d
UNION ALL SELECT metric_date, 'null_rate_purchase_date', np FROM d
UNION ALL SELECT metric_date, 'null_rate_payment_method', nm FROM d

WITH stg AS ({staging}),
d AS (SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS rows,
             count_if(purchase_date IS NULL) AS a, count_if(payment_method IS NULL) AS b,
             count_if(discount_percentage IS NULL) AS c
      FROM stg GROUP BY 1),
s AS (SELECT load_date, rows, 'purchase_date' AS column_name, a / rows AS null_rate FROM d
      UNION ALL SELECT load_date, rows, 'payment_method', b / rows FROM d
      UNION ALL SELECT load_date, rows, 'discount_percentage', c / rows FROM d),
x AS (SELECT *, null_rate - lag(null_rate) OVER (PARTITION BY column_name ORDER BY load_date) AS change FROM s)
SELECT load_date, column_name, CAST(rows AS BIGINT) AS rows, null_rate, change,
       CASE WHEN change IS NULL THEN 'pass' WHEN abs(change) > 0.05 THEN 'error'
            WHEN abs(change) > 0.01 THEN 'warn' ELSE 'pass' END AS status
FROM x

WITH stg AS (SELECT *, CAST(loaded_at AS DATE) AS load_date FROM ({staging})),
u AS (SELECT load_date, min(purchase_date) AS d FROM stg GROUP BY load_date, user_id),
p AS (SELECT load_date, product_id, category, min(purchase_date) AS d FROM stg GROUP BY ALL),
o AS (SELECT s.* FROM stg s JOIN p USING (load_date, product_id)),
c AS (
    SELECT load_date, 'master_users' AS relation, 'first_purchase_date' AS column_name, count(*) AS n, count_if(d IS NULL) AS missing FROM u GROUP BY ALL
    UNION ALL SELECT load_date, 'master_products', 'first_sold_date', count(*), count_if(d IS NULL) FROM p GROUP BY ALL
    UNION ALL SELECT load_date, 'master_orders', 'order_date', count(*), count_if(purchase_date IS NULL) FROM o GROUP BY ALL
    UNION ALL SELECT load_date, 'master_orders', 'payment_method', count(*), count_if(payment_method IS NULL) FROM o GROUP BY ALL
    UNION ALL SELECT load_date, 'master_orders', 'discount_percentage', count(*), count_if(discount_percentage IS NULL) FROM o GROUP BY ALL),
l AS (
    SELECT *, lag(n) OVER w AS n0, lag(missing) OVER w AS missing0 FROM c
    WINDOW w AS (PARTITION BY relation, column_name ORDER BY load_date))
SELECT load_date, relation, column_name, CAST(n AS BIGINT) AS rows, missing / n AS null_rate, missing / n - missing0 / n0 AS change,
       CASE WHEN abs(missing * n0 - missing0 * n) * 20 > n * n0 THEN 'error'
            WHEN abs(missing * n0 - missing0 * n) * 100 > n * n0 THEN 'warn' ELSE 'pass' END AS status
FROM l

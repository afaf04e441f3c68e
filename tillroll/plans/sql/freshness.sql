WITH stg AS ({staging}), o AS ({orders}),
l AS (SELECT max(loaded_at) AS last_seen FROM stg),
d AS (SELECT max(order_date) AS d FROM o)
SELECT 'staging_loaded_at' AS check_name, last_seen,
       CAST(date_diff('microsecond', last_seen, {run_ts}) AS DOUBLE) / 3600000000.0 AS age,
       CASE WHEN last_seen IS NULL THEN 'error'
            WHEN date_diff('microsecond', last_seen, {run_ts}) / 3600000000.0 > 6 THEN 'error'
            WHEN date_diff('microsecond', last_seen, {run_ts}) / 3600000000.0 > 2 THEN 'warn' ELSE 'pass' END AS status
FROM l
UNION ALL
SELECT 'orders_order_date', CAST(d AS TIMESTAMP), CAST(date_diff('day', d, CAST({run_ts} AS DATE)) AS DOUBLE),
       CASE WHEN d IS NULL THEN 'error' WHEN date_diff('day', d, CAST({run_ts} AS DATE)) > 2 THEN 'error'
            WHEN date_diff('day', d, CAST({run_ts} AS DATE)) > 1 THEN 'warn' ELSE 'pass' END
FROM d

WITH stg AS ({staging}),
per_day AS (SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS rows FROM stg GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS DATE) AS load_date
        FROM per_day),
days AS (SELECT c.load_date, CAST(coalesce(p.rows, 0) AS BIGINT) AS rows FROM cal c LEFT JOIN per_day p USING (load_date)),
w AS (SELECT *, count(*) OVER t AS n, avg(rows) OVER t AS a FROM days
      WINDOW t AS (ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
x AS (SELECT load_date, rows, CASE WHEN n = 7 THEN CAST(a AS DOUBLE) END AS trailing_avg FROM w)
SELECT load_date, rows, trailing_avg,
       CASE WHEN trailing_avg IS NOT NULL AND trailing_avg <> 0 THEN (rows - trailing_avg) / trailing_avg END AS change,
       CASE WHEN trailing_avg IS NULL OR trailing_avg = 0 THEN 'pass'
            WHEN abs((rows - trailing_avg) / trailing_avg) > 0.5 THEN 'error'
            WHEN abs((rows - trailing_avg) / trailing_avg) > 0.3 THEN 'warn' ELSE 'pass' END AS status
FROM x

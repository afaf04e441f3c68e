WITH r AS (
    SELECT DISTINCT run_id, CAST(run_ts AS TIMESTAMP) AS run_ts, relation, test, column_name, rule, severity, failures
    FROM check_results WHERE failures IS NOT NULL),
p AS (
    SELECT *, lag(failures) OVER (PARTITION BY relation, test, column_name, rule ORDER BY run_ts, run_id) AS previous_failures
    FROM r),
s AS (SELECT *, failures > 0 AND coalesce(previous_failures, 0) = 0 AS started_failing FROM p)
SELECT a.*, CASE WHEN a.failures > 0 THEN (
           SELECT max(b.run_ts) FROM s b
           WHERE b.started_failing AND (b.relation, b.test, b.column_name, b.rule) = (a.relation, a.test, a.column_name, a.rule)
             AND (b.run_ts < a.run_ts OR b.run_ts = a.run_ts AND b.run_id <= a.run_id)) END AS failing_since
FROM s a

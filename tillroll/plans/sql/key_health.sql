WITH stg AS ({staging}), u AS ({users}), o AS ({orders}),
m AS (
    SELECT 'orphan_user_rate' AS metric, count_if(user_master_id IS NULL) AS numerator, count(*) AS denominator,
           0.05 AS warn, 0.10 AS error FROM o
    UNION ALL
    SELECT 'duplicate_user_rate', count(*) - count(DISTINCT source_user_id), count(*), NULL, 0.0 FROM u
    UNION ALL
    SELECT 'duplicate_transaction_rate', count(*) - count(DISTINCT transaction_id), count(*), NULL, 0.0 FROM stg
)
SELECT metric, CAST(numerator AS BIGINT) AS numerator, CAST(denominator AS BIGINT) AS denominator,
       CASE WHEN denominator > 0 THEN numerator / denominator END AS rate,
       CASE WHEN denominator = 0 THEN 'pass' WHEN numerator / denominator > error THEN 'error'
            WHEN warn IS NOT NULL AND numerator / denominator > warn THEN 'warn' ELSE 'pass' END AS status
FROM m

WITH h AS ({history})
SELECT previous_status, order_status, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT source_transaction_id) AS BIGINT) AS orders
FROM h GROUP BY 1, 2

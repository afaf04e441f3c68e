WITH stg AS ({staging})
SELECT product_id, list_sort(list(DISTINCT category)) AS categories, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS transactions
FROM stg GROUP BY product_id HAVING count(DISTINCT category) > 1

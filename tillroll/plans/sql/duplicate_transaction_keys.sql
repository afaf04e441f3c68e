WITH stg AS ({staging})
SELECT transaction_id, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT loaded_at) AS BIGINT) AS distinct_loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT row(user_id, product_id, category, purchase_date, payment_method, price,
                          discount_percentage, final_price)) = 1 AS identical
FROM stg GROUP BY transaction_id HAVING count(*) > 1

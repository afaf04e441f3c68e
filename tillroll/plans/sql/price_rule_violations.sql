WITH stg AS ({staging})
SELECT transaction_id, 'price_positive' AS rule, 'error' AS severity, price, discount_percentage, final_price
FROM stg WHERE NOT (price > 0)
UNION ALL
SELECT transaction_id, 'discount_range', 'warn', price, discount_percentage, final_price
FROM stg WHERE NOT (discount_percentage BETWEEN 0 AND 100)
UNION ALL
SELECT transaction_id, 'final_nonnegative', 'error', price, discount_percentage, final_price
FROM stg WHERE NOT (final_price >= 0)
UNION ALL
SELECT transaction_id, 'final_not_above_price', 'error', price, discount_percentage, final_price
FROM stg WHERE NOT (final_price <= price)

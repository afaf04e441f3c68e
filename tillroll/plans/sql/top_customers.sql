WITH u AS ({users}),
r AS (SELECT *, row_number() OVER (ORDER BY lifetime_value DESC, source_user_id ASC) AS rank FROM u)
SELECT CAST(rank AS INTEGER) AS rank, source_user_id, lifetime_value, total_orders, customer_segment FROM r WHERE rank <= 100

WITH stg AS ({staging})
SELECT transaction_id, user_id, purchase_date, loaded_at,
       CAST(date_diff('day', purchase_date, CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days
FROM stg WHERE purchase_date IS NOT NULL AND date_diff('day', purchase_date, CAST(loaded_at AS DATE)) > 1

WITH stg AS ({staging}), upd AS ({updates}), iv AS ({intervals}),
sales AS (SELECT transaction_id, min(purchase_date) AS sold_on, min(CAST(CAST(final_price AS VARCHAR) AS DECIMAL(18, 2))) AS sale
          FROM stg GROUP BY 1),
amounts AS (
    SELECT transaction_id, 0 AS is_update, NULL AS update_id, 'SALE' AS entry_type, sold_on AS booked_on, sale AS amount,
           NULL AS status_at, NULL AS loaded_at FROM sales
    UNION ALL
    SELECT transaction_id, 1, update_id, status, CAST(status_at AS DATE),
           coalesce(CAST(CAST(final_price AS VARCHAR) AS DECIMAL(18, 2)), sale), status_at, loaded_at
    FROM upd JOIN sales ON transaction_key = transaction_id WHERE status IS NOT NULL
),
differences AS (
    SELECT *, amount - coalesce(lag(amount) OVER w, 0) AS usd FROM amounts
    WINDOW w AS (PARTITION BY transaction_id
                 ORDER BY is_update, status_at NULLS FIRST, loaded_at NULLS FIRST, update_id NULLS FIRST)
),
entries AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY is_update, status_at NULLS FIRST, loaded_at NULLS FIRST, update_id NULLS FIRST) AS entry_no
    FROM differences WHERE is_update = 0 OR usd <> 0
)
SELECT transaction_id AS source_transaction_id, entry_no, entry_type, update_id, booked_on, usd AS amount_usd,
       CAST(usd * CAST(CAST(i.rate AS VARCHAR) AS DECIMAL(19, 12)) AS DECIMAL(18, 2)) AS amount_gbp
FROM entries LEFT JOIN iv i ON i.currency_from = 'USD' AND i.currency_to = 'GBP' AND booked_on >= i.valid_from
     AND (i.valid_to IS NULL OR booked_on < i.valid_to)

WITH o AS ({orders}), upd AS ({updates}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_key
                                                  ORDER BY status_at DESC, loaded_at DESC, update_id DESC) AS rn
                     FROM upd WHERE transaction_key IS NOT NULL AND status IS NOT NULL) WHERE rn = 1)
SELECT o.* REPLACE (
           coalesce(w.status, o.order_status) AS order_status,
           CASE WHEN w.transaction_key IS NULL THEN o.original_final_price
                ELSE coalesce(CAST(CAST(w.final_price AS VARCHAR) AS DECIMAL(18, 2)), o.original_final_price) END
               AS original_final_price,
           CASE WHEN w.transaction_key IS NULL THEN o.dbt_updated_at ELSE {run_ts} END AS dbt_updated_at)
FROM o LEFT JOIN w ON o.source_transaction_id = w.transaction_key

WITH stg AS ({staging}), upd AS ({updates}),
kept AS (SELECT * FROM upd WHERE transaction_key IS NOT NULL AND status IS NOT NULL
           AND transaction_key IN (SELECT transaction_id FROM stg)),
l AS (SELECT *, lag(status) OVER (PARTITION BY transaction_key ORDER BY status_at, loaded_at, update_id) AS prev FROM kept),
c AS (SELECT * FROM l WHERE prev IS NULL OR prev <> status)
SELECT transaction_key AS source_transaction_id,
       CAST(row_number() OVER (PARTITION BY transaction_key ORDER BY status_at, loaded_at, update_id) AS BIGINT)
           AS order_version,
       status AS order_status, prev AS previous_status, status_at, update_id
FROM c

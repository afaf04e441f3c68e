WITH stg AS ({staging}), upd AS ({updates})
SELECT update_id, transaction_key, raw_status AS order_status, status_at, loaded_at,
       CASE WHEN transaction_key IS NULL THEN 'missing_field' ELSE 'no_match' END AS reason
FROM upd
WHERE transaction_key IS NULL OR transaction_key NOT IN (SELECT transaction_id FROM stg)

WITH stg AS ({staging}),
f AS (SELECT user_id, transaction_id, min(loaded_at) AS load FROM stg GROUP BY 1, 2),
n AS (SELECT user_id, load, count(*) AS k FROM f GROUP BY 1, 2),
c AS (SELECT user_id, load, sum(k) OVER (PARTITION BY user_id ORDER BY load ROWS UNBOUNDED PRECEDING) AS orders FROM n),
s AS (SELECT user_id, load, CASE WHEN orders >= 10 THEN 'VIP' WHEN orders >= 5 THEN 'LOYAL'
                                 WHEN orders >= 2 THEN 'REPEAT' ELSE 'NEW' END AS seg FROM c),
starts AS (SELECT *, lag(seg) OVER (PARTITION BY user_id ORDER BY load) AS prev FROM s),
v AS (SELECT user_id, seg, load AS valid_from FROM starts WHERE prev IS NULL OR prev <> seg)
SELECT md5(user_id) AS user_master_id, user_id AS source_user_id, seg AS customer_segment, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) IS NULL AS is_current
FROM v

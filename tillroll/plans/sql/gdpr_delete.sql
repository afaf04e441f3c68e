WITH u AS ({users}),
r AS (SELECT DISTINCT request_id, user_id, reason, CAST(requested_at AS TIMESTAMP) AS requested_at FROM deletion_requests
      WHERE requested_at <= {run_ts}),
f AS (SELECT * FROM (SELECT trim(upper(user_id), ' ') AS k, requested_at, reason,
                            row_number() OVER (PARTITION BY trim(upper(user_id), ' ') ORDER BY requested_at, request_id) AS rn
                     FROM r) WHERE rn = 1)
SELECT u.user_master_id, u.source_user_id, f.k IS NOT NULL AS is_deleted, f.requested_at AS deleted_at,
       f.reason AS deleted_reason
FROM u LEFT JOIN f ON u.source_user_id = f.k

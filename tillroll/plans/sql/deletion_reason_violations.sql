SELECT DISTINCT request_id, user_id, reason, CAST(requested_at AS TIMESTAMP) AS requested_at
FROM deletion_requests
WHERE reason IS NOT NULL
  AND reason NOT IN ('USER_REQUEST', 'ACCOUNT_CLOSURE', 'REGULATORY_REQUIREMENT', 'DATA_RETENTION_POLICY', 'LEGAL_OBLIGATION')

-- Exact sums, typed as decimal(28,2).
SELECT * REPLACE (CAST(revenue_usd AS DECIMAL(28, 2)) AS revenue_usd, CAST(guest_revenue_usd AS DECIMAL(28, 2)) AS guest_revenue_usd) FROM (
WITH stg AS ({staging})
SELECT CAST(loaded_at AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(user_id = '00000000') AS BIGINT) AS guest_rows,
       count_if(user_id = '00000000') / count(*) AS guest_row_share,
       sum(CAST(CAST(final_price AS VARCHAR) AS DECIMAL(18, 2))) AS revenue_usd,
       coalesce(sum(CASE WHEN user_id = '00000000' THEN CAST(CAST(final_price AS VARCHAR) AS DECIMAL(18, 2)) END), 0)
           AS guest_revenue_usd,
       CASE WHEN sum(CAST(CAST(final_price AS VARCHAR) AS DECIMAL(18, 2))) <> 0 THEN
           CAST(coalesce(sum(CASE WHEN user_id = '00000000' THEN CAST(CAST(final_price AS VARCHAR) AS DECIMAL(18, 2)) END), 0) AS DOUBLE)
           / CAST(sum(CAST(CAST(final_price AS VARCHAR) AS DECIMAL(18, 2))) AS DOUBLE) END AS guest_revenue_share
FROM stg GROUP BY 1
)

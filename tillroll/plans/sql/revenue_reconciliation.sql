WITH stg AS (SELECT *, CAST(CAST(final_price AS VARCHAR) AS DECIMAL(18, 2)) AS usd FROM ({staging})),
raw AS (
    SELECT CAST(LOADED_AT AS TIMESTAMP) AS loaded_at, coalesce(sum(CAST(CAST(FINAL_PRICE_RS AS VARCHAR) AS DECIMAL(18, 2))), 0) AS raw_usd
    FROM raw_transactions GROUP BY 1),
s AS (
    SELECT loaded_at, sum(usd) AS staged, sum(usd) FILTER (place > 1) AS repeated
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at, usd) AS place FROM stg) GROUP BY 1),
o AS (SELECT source_loaded_at AS loaded_at, sum(original_final_price) AS orders_usd FROM ({orders}) GROUP BY 1)
SELECT loaded_at, raw_usd, raw_usd - coalesce(staged, 0) AS rejected_usd, coalesce(staged, 0) AS staged_usd, coalesce(repeated, 0) AS repeated_usd,
       coalesce(orders_usd, 0) AS orders_usd, coalesce(orders_usd, 0) - coalesce(staged, 0) AS fan_out_usd
FROM raw LEFT JOIN s USING (loaded_at) LEFT JOIN o USING (loaded_at)

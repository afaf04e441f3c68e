WITH l AS (SELECT LOADED_AT AS loaded_at, count(*) AS rows FROM raw_transactions GROUP BY 1),
g AS (SELECT loaded_at, lag(loaded_at) OVER (ORDER BY loaded_at) AS previous_loaded_at, rows FROM l)
SELECT loaded_at, previous_loaded_at,
       date_diff('minute', previous_loaded_at, loaded_at) / 60.0 AS gap_hours,
       CAST(CASE WHEN previous_loaded_at IS NULL THEN 0
                 ELSE greatest(CAST(round(date_diff('minute', previous_loaded_at, loaded_at) / 60.0 / 24) AS BIGINT) - 1, 0)
            END AS BIGINT) AS missed_loads,
       CAST(rows AS BIGINT) AS rows
FROM g

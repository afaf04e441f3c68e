WITH u AS (
    SELECT user_id, CAST(DATE '2024-12-31' - max(purchase_date) AS INTEGER) AS recency_days,
           CAST(count(DISTINCT transaction_id) AS BIGINT) AS frequency,
           sum(CAST(CAST(final_price AS VARCHAR) AS DECIMAL(18, 2))) AS monetary
    FROM ({staging}) WHERE purchase_date <= DATE '2024-12-31' GROUP BY user_id),
s AS (
    SELECT *, 1 + CAST(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
           1 + CAST(5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
           1 + CAST(5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
    FROM u)
SELECT *, concat(r_score, f_score, m_score) AS rfm FROM s

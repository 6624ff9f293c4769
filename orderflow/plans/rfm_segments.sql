-- with shop_facts
SELECT * FROM (
WITH base AS (SELECT customer_id, CAST(date_diff('day', CAST(last_order_at AS DATE), DATE '2026-12-01') AS INTEGER) AS recency_days,
                     orders AS frequency, total_spent AS monetary FROM clv WHERE total_spent IS NOT NULL AND last_order_at IS NOT NULL),
s AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
             CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
             CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score FROM base)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment FROM s
)

-- with shop_facts
SELECT * FROM (
SELECT customer_id, id, created_date, cost,
       coalesce(CAST(sum(cost_exact) OVER (PARTITION BY customer_id ORDER BY created_date, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE), 0.0) AS cumulative_spend
FROM fact_orders WHERE customer_id IS NOT NULL AND created_date IS NOT NULL
)

-- with shop_facts
SELECT * FROM (
SELECT state, count(*) AS orders, count(DISTINCT customer_id) AS customers, CAST(sum(cost_exact) AS DOUBLE) AS revenue,
       CAST(sum(cost_exact) AS DOUBLE) / count(*) AS avg_order_value
FROM fact_orders WHERE cost IS NOT NULL GROUP BY state
)

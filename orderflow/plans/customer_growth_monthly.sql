-- with shop_facts
SELECT * FROM (
SELECT month, new_customers, sum(new_customers) OVER (ORDER BY month) AS cumulative_customers, with_orders FROM (
  SELECT date_trunc('month', f.created_time)::DATE AS month, count(*) AS new_customers,
         count(*) FILTER (WHERE f.id IN (SELECT customer_id FROM fact_orders WHERE customer_id IS NOT NULL)) AS with_orders
  FROM fact_customer f WHERE f.created_time IS NOT NULL GROUP BY 1)
)

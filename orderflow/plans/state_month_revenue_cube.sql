-- with shop_facts
SELECT * FROM (
SELECT state, month,
       CASE grouping(state, month) WHEN 0 THEN 'state_month' WHEN 1 THEN 'state' WHEN 2 THEN 'month' ELSE 'all' END AS grouping_set,
       count(*) AS orders, CAST(sum(cost_exact) AS DOUBLE) AS revenue
FROM (SELECT state, date_trunc('month', created_date)::DATE AS month, cost_exact FROM fact_orders
      WHERE cost IS NOT NULL AND created_date IS NOT NULL)
GROUP BY CUBE (state, month)
)

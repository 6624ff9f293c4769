-- with shop_facts
SELECT * FROM (
SELECT CAST(isodow(created_date) AS INTEGER) AS weekday, CAST(hour(created_date) AS INTEGER) AS hour, count(*) AS orders,
       coalesce(CAST(sum(cost_exact) AS DOUBLE), 0.0) AS revenue
FROM fact_orders WHERE created_date IS NOT NULL GROUP BY 1, 2
)

-- with shop_facts
SELECT * FROM (
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', created_date)::DATE AS month FROM fact_orders
           WHERE customer_id IS NOT NULL AND created_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
g AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since, count(*) AS active_customers
      FROM a JOIN c USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT g.cohort_month, g.months_since, g.active_customers, s.cohort_size, g.active_customers / s.cohort_size AS retention
FROM g JOIN s USING (cohort_month)
)

-- with shop_facts
SELECT * FROM (
SELECT product, count(DISTINCT id) AS orders, sum(quantity) AS units, CAST(sum(line_total) AS DOUBLE) AS revenue,
       count(DISTINCT customer_id) AS customers, min(created_date) AS first_sold, max(created_date) AS last_sold
FROM fact_order_line GROUP BY product
)

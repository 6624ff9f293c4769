-- with shop_facts
SELECT * FROM (
SELECT CAST(created_date AS DATE) AS order_date, count(DISTINCT id) AS orders, count(*) AS lines,
       sum(quantity) AS units, CAST(sum(line_total) AS DOUBLE) AS revenue,
       CAST(sum(line_total) AS DOUBLE) / count(DISTINCT id) AS avg_order_value
FROM fact_order_line WHERE created_date IS NOT NULL GROUP BY 1
)

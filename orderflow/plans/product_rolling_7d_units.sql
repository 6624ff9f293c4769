-- with shop_facts
SELECT * FROM (
SELECT product, sale_date, units,
       sum(units) OVER (PARTITION BY product ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS units_7d,
       CAST(sum(rev) OVER (PARTITION BY product ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) AS revenue_7d
FROM (SELECT product, CAST(created_date AS DATE) AS sale_date, sum(quantity) AS units, sum(line_total) AS rev
      FROM fact_order_line WHERE created_date IS NOT NULL GROUP BY 1, 2)
)

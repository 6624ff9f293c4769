-- with shop_facts
SELECT * FROM (
SELECT month, category, CASE WHEN grouping(month, category) = 0 THEN 'detail' WHEN grouping(month, category) = 1 THEN 'month' ELSE 'all' END AS level,
       count(*) AS lines, sum(quantity) AS units, CAST(sum(line_total) AS DOUBLE) AS revenue
FROM (SELECT date_trunc('month', l.created_date)::DATE AS month, c.category, l.quantity, l.line_total
      FROM fact_order_line l LEFT JOIN categories c ON c.product = l.product WHERE l.created_date IS NOT NULL)
GROUP BY ROLLUP (month, category)
)

-- with shop_facts
SELECT * FROM (
SELECT CAST(n_lines AS INTEGER) AS basket_size, count(*) AS orders, count(*) / (SELECT count(*) FROM fact_orders) AS share
FROM fact_orders GROUP BY n_lines
)

-- with shop_facts
SELECT * FROM (
WITH b AS (SELECT DISTINCT id, product FROM fact_order_line),
n AS (SELECT count(DISTINCT id) AS n FROM b),
p AS (SELECT product, count(*) AS cnt FROM b GROUP BY product),
t AS (SELECT x.product AS product_a, y.product AS product_b, count(*) AS together FROM b x JOIN b y ON x.id = y.id AND x.product < y.product GROUP BY 1, 2)
SELECT t.product_a, t.product_b, t.together, pa.cnt AS orders_a, pb.cnt AS orders_b,
       t.together / n.n AS support, t.together / pa.cnt AS confidence_ab, t.together / pb.cnt AS confidence_ba,
       t.together * n.n / (pa.cnt * pb.cnt) AS lift
FROM t JOIN p pa ON pa.product = t.product_a JOIN p pb ON pb.product = t.product_b, n
)

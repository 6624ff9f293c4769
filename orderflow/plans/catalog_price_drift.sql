-- with shop_facts
WITH sl AS (
    SELECT o.order_id, c.product_id, pe.key AS product_name, pe.price AS unit_price
    FROM stg_o o JOIN pe ON pe.rid = o.rid JOIN qe ON qe.rid = o.rid AND qe.key = pe.key
    JOIN stg_p c ON c.product_name = pe.key
),
g AS (SELECT product_id, product_name, unit_price, count(*) AS lines, count(DISTINCT order_id) AS orders FROM sl GROUP BY 1, 2, 3),
lp AS (SELECT DISTINCT product_id, price AS list_price FROM stg_p WHERE product_id IS NOT NULL)
SELECT g.product_id, g.product_name, lp.list_price, g.unit_price, g.lines, g.orders,
       CAST(g.unit_price - lp.list_price AS DECIMAL(11, 2)) AS diff,
       CASE WHEN lp.list_price <> 0 THEN CAST((g.unit_price - lp.list_price) AS DOUBLE) / CAST(lp.list_price AS DOUBLE) * 100 END AS pct
FROM g JOIN lp ON lp.product_id = g.product_id

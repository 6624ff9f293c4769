WITH cur AS (SELECT DISTINCT id, created_date, customer_id, order_products, order_quantity FROM raw_orders WHERE id IS NOT NULL),
old AS (SELECT DISTINCT id, created_date, customer_id, order_products, order_quantity FROM orders_snapshot WHERE id IS NOT NULL),
cur_only AS (SELECT * FROM cur EXCEPT SELECT * FROM old),
old_only AS (SELECT * FROM old EXCEPT SELECT * FROM cur),
ids AS (
    SELECT id,
           CASE WHEN id NOT IN (SELECT id FROM old) THEN 'c'
                WHEN id NOT IN (SELECT id FROM cur) THEN 'd'
                WHEN id IN (SELECT id FROM cur_only) OR id IN (SELECT id FROM old_only) THEN 'u' END AS op
    FROM (SELECT id FROM cur UNION SELECT id FROM old)
)
SELECT ids.id AS order_id, ids.op, cur.created_date, cur.customer_id, cur.order_products, cur.order_quantity
FROM ids JOIN cur ON cur.id = ids.id WHERE ids.op IN ('c', 'u')
UNION ALL
SELECT id, op, NULL, NULL, NULL, NULL FROM ids WHERE op = 'd'

WITH r AS (SELECT DISTINCT id, created_date, customer_id, order_products, order_quantity FROM raw_orders WHERE id IS NOT NULL),
g AS (
    SELECT id, count(*) AS versions,
           count(DISTINCT created_date) + max(CASE WHEN created_date IS NULL THEN 1 ELSE 0 END) > 1 AS d1,
           count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) > 1 AS d2,
           count(DISTINCT order_products) + max(CASE WHEN order_products IS NULL THEN 1 ELSE 0 END) > 1 AS d3,
           count(DISTINCT order_quantity) + max(CASE WHEN order_quantity IS NULL THEN 1 ELSE 0 END) > 1 AS d4
    FROM r GROUP BY id HAVING count(*) > 1
)
SELECT id AS order_id, versions,
       list_filter(['created_date', 'customer_id', 'order_products', 'order_quantity'],
                   lambda x, i: [d1, d2, d3, d4][i]) AS differing_columns
FROM g

-- with change_rows
SELECT * FROM (
WITH last AS (SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_offset DESC) = 1),
t AS (SELECT DISTINCT id AS order_id, created_date, customer_id, order_products, order_quantity FROM raw_orders WHERE id IS NOT NULL)
SELECT t.*, CAST(NULL AS VARCHAR) AS last_op FROM t WHERE t.order_id NOT IN (SELECT order_id FROM last WHERE order_id IS NOT NULL)
UNION ALL
SELECT order_id, created_date, customer_id, order_products, order_quantity, op FROM last WHERE op <> 'd'
)

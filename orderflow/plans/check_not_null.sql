WITH sc AS (SELECT * FROM raw_customer WHERE id IS NOT NULL AND (state IS NULL OR length(state) <= 2)),
so AS (SELECT * FROM raw_orders WHERE id IS NOT NULL)
SELECT 'raw_customer' AS relation, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows, count(*) AS total_rows FROM raw_customer
UNION ALL SELECT 'raw_orders', 'id', count(*) FILTER (WHERE id IS NULL), count(*) FROM raw_orders
UNION ALL SELECT 'raw_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM raw_orders
UNION ALL SELECT 'stg_customer', 'customer_id', count(*) FILTER (WHERE id IS NULL), count(*) FROM sc
UNION ALL SELECT 'stg_customer', 'full_name', count(*) FILTER (WHERE full_name IS NULL), count(*) FROM sc
UNION ALL SELECT 'stg_orders', 'order_id', count(*) FILTER (WHERE id IS NULL), count(*) FROM so
UNION ALL SELECT 'stg_orders', 'created_at', count(*) FILTER (WHERE created_date IS NULL), count(*) FROM so
UNION ALL SELECT 'stg_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM so
UNION ALL SELECT 'stg_orders', 'order_quantity', count(*) FILTER (WHERE order_quantity IS NULL), count(*) FROM so

SELECT 'raw_customer' AS relation, 'id' AS column_name, id AS value, count(*) AS occurrences
FROM raw_customer WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'raw_orders', 'id', id, count(*) FROM raw_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'stg_customer', 'customer_id', id, count(*) FROM raw_customer
WHERE id IS NOT NULL AND (state IS NULL OR length(state) <= 2) GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'stg_orders', 'order_id', id, count(*) FROM raw_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1

WITH sc AS (SELECT id FROM raw_customer WHERE id IS NOT NULL AND (state IS NULL OR length(state) <= 2))
SELECT 'raw_orders' AS relation, o.id AS order_id, o.customer_id
FROM raw_orders o
WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customer c WHERE c.id = o.customer_id)
UNION ALL
SELECT 'stg_orders', o.id, o.customer_id
FROM raw_orders o
WHERE o.id IS NOT NULL AND o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sc WHERE sc.id = o.customer_id)

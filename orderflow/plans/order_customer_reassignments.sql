WITH o AS (SELECT DISTINCT id, customer_id FROM orders_snapshot WHERE id IS NOT NULL),
n AS (SELECT DISTINCT id, customer_id FROM raw_orders WHERE id IS NOT NULL),
k AS (SELECT DISTINCT id FROM raw_customer WHERE id IS NOT NULL)
SELECT o.id AS order_id, o.customer_id AS old_customer_id, n.customer_id AS new_customer_id,
       o.customer_id IN (SELECT id FROM k) IS TRUE AS old_known, n.customer_id IN (SELECT id FROM k) IS TRUE AS new_known
FROM o JOIN n ON o.id = n.id WHERE o.customer_id IS DISTINCT FROM n.customer_id

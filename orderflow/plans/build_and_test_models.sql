-- with shop_facts
SELECT * FROM (
    WITH accepted(code) AS (
        SELECT unnest(string_split('AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC', ' '))
    ),
    t(test_name, kind, relation, column_name, failures) AS (
        SELECT 'unique_raw_customer_id', 'unique', 'raw_customer', 'id',
               (SELECT count(*) FROM (SELECT id FROM raw_customer WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
        UNION ALL SELECT 'not_null_raw_customer_id', 'not_null', 'raw_customer', 'id', (SELECT count(*) FROM raw_customer WHERE id IS NULL)
        UNION ALL SELECT 'accepted_values_raw_customer_state', 'accepted_values', 'raw_customer', 'state',
               (SELECT count(DISTINCT state) FROM raw_customer WHERE state IS NOT NULL AND state NOT IN (SELECT code FROM accepted))
        UNION ALL SELECT 'unique_raw_orders_id', 'unique', 'raw_orders', 'id',
               (SELECT count(*) FROM (SELECT id FROM raw_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
        UNION ALL SELECT 'not_null_raw_orders_id', 'not_null', 'raw_orders', 'id', (SELECT count(*) FROM raw_orders WHERE id IS NULL)
        UNION ALL SELECT 'not_null_raw_orders_customer_id', 'not_null', 'raw_orders', 'customer_id',
               (SELECT count(*) FROM raw_orders WHERE customer_id IS NULL)
        UNION ALL SELECT 'relationships_raw_orders_customer_id', 'relationships', 'raw_orders', 'customer_id',
               (SELECT count(*) FROM raw_orders o WHERE customer_id IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM raw_customer c WHERE c.id = o.customer_id))
        UNION ALL SELECT 'unique_stg_customer_customer_id', 'unique', 'stg_customer', 'customer_id',
               (SELECT count(*) FROM (SELECT customer_id FROM stg_c WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
        UNION ALL SELECT 'not_null_stg_customer_customer_id', 'not_null', 'stg_customer', 'customer_id',
               (SELECT count(*) FROM stg_c WHERE customer_id IS NULL)
        UNION ALL SELECT 'not_null_stg_customer_full_name', 'not_null', 'stg_customer', 'full_name',
               (SELECT count(*) FROM stg_c WHERE full_name IS NULL)
        UNION ALL SELECT 'accepted_values_stg_customer_state', 'accepted_values', 'stg_customer', 'state',
               (SELECT count(DISTINCT state) FROM stg_c WHERE state IS NOT NULL AND state NOT IN (SELECT code FROM accepted))
        UNION ALL SELECT 'unique_stg_orders_order_id', 'unique', 'stg_orders', 'order_id',
               (SELECT count(*) FROM (SELECT order_id FROM stg_o GROUP BY 1 HAVING count(*) > 1))
        UNION ALL SELECT 'not_null_stg_orders_order_id', 'not_null', 'stg_orders', 'order_id', (SELECT count(*) FROM stg_o WHERE order_id IS NULL)
        UNION ALL SELECT 'not_null_stg_orders_created_at', 'not_null', 'stg_orders', 'created_at', (SELECT count(*) FROM stg_o WHERE created_at IS NULL)
        UNION ALL SELECT 'not_null_stg_orders_customer_id', 'not_null', 'stg_orders', 'customer_id', (SELECT count(*) FROM stg_o WHERE customer_id IS NULL)
        UNION ALL SELECT 'not_null_stg_orders_order_quantity', 'not_null', 'stg_orders', 'order_quantity',
               (SELECT count(*) FROM stg_o WHERE order_quantity IS NULL)
        UNION ALL SELECT 'relationships_stg_orders_customer_id', 'relationships', 'stg_orders', 'customer_id',
               (SELECT count(*) FROM stg_o o WHERE customer_id IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM stg_c c WHERE c.customer_id = o.customer_id))
    )
    SELECT test_name, kind, relation, column_name,
           CASE WHEN kind = 'accepted_values' THEN 'warn' ELSE 'error' END AS severity, failures,
           CASE WHEN failures = 0 THEN 'pass' WHEN kind = 'accepted_values' THEN 'warn' ELSE 'fail' END AS status
    FROM t
)

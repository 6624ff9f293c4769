-- with shop_facts
SELECT * FROM (
    WITH c AS (SELECT DISTINCT * FROM stg_c),
    cg AS (
        SELECT customer_id AS key, count(*) AS versions,
               list_filter(['city', 'created_at', 'first_name', 'full_address', 'full_name', 'last_name', 'postcode',
                            'salutation', 'state', 'street_name', 'street_number'],
                   lambda x, i: [
                       count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) > 1,
                       count(DISTINCT created_at) + max(CASE WHEN created_at IS NULL THEN 1 ELSE 0 END) > 1,
                       count(DISTINCT first_name) + max(CASE WHEN first_name IS NULL THEN 1 ELSE 0 END) > 1,
                       count(DISTINCT full_address) + max(CASE WHEN full_address IS NULL THEN 1 ELSE 0 END) > 1,
                       count(DISTINCT full_name) + max(CASE WHEN full_name IS NULL THEN 1 ELSE 0 END) > 1,
                       count(DISTINCT last_name) + max(CASE WHEN last_name IS NULL THEN 1 ELSE 0 END) > 1,
                       count(DISTINCT postcode) + max(CASE WHEN postcode IS NULL THEN 1 ELSE 0 END) > 1,
                       count(DISTINCT salutation) + max(CASE WHEN salutation IS NULL THEN 1 ELSE 0 END) > 1,
                       count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END) > 1,
                       count(DISTINCT street_name) + max(CASE WHEN street_name IS NULL THEN 1 ELSE 0 END) > 1,
                       count(DISTINCT street_number) + max(CASE WHEN street_number IS NULL THEN 1 ELSE 0 END) > 1
                   ][i]) AS differing_columns
        FROM c WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
    ),
    o AS (SELECT DISTINCT order_id, created_at, customer_id, p, q FROM canon),
    og AS (
        SELECT order_id AS key, count(*) AS versions,
               list_filter(['created_at', 'customer_id', 'order_products', 'order_quantity'],
                   lambda x, i: [
                       count(DISTINCT created_at) + max(CASE WHEN created_at IS NULL THEN 1 ELSE 0 END) > 1,
                       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) > 1,
                       count(DISTINCT p) + max(CASE WHEN p IS NULL THEN 1 ELSE 0 END) > 1,
                       count(DISTINCT q) + max(CASE WHEN q IS NULL THEN 1 ELSE 0 END) > 1
                   ][i]) AS differing_columns
        FROM o GROUP BY order_id HAVING count(*) > 1
    )
    SELECT 'fact.customer' AS table_name, key, versions, differing_columns FROM cg
    UNION ALL
    SELECT 'fact.orders', key, versions, differing_columns FROM og
)

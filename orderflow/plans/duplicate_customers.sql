-- with shop_facts
WITH p AS (
    SELECT DISTINCT customer_id, lower(trim(regexp_replace(full_name, '\s+', ' ', 'g'))) AS name,
           lower(trim(regexp_replace(full_address, '\s+', ' ', 'g'))) AS address
    FROM stg_c WHERE full_name IS NOT NULL AND full_address IS NOT NULL
),
g AS (SELECT name, address, count(*) AS group_size, min(customer_id) AS group_key FROM p GROUP BY 1, 2 HAVING count(*) > 1)
SELECT p.customer_id, g.group_key, g.group_size, p.name, p.address FROM p JOIN g USING (name, address)

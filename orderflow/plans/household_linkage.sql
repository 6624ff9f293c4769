-- with shop_facts
SELECT * FROM (
    WITH RECURSIVE nodes AS (SELECT DISTINCT customer_id FROM stg_c),
    edges AS (
        SELECT DISTINCT customer_id, 'a:' || lower(trim(regexp_replace(full_address, '\s+', ' ', 'g'))) AS k FROM stg_c
        WHERE lower(trim(regexp_replace(full_address, '\s+', ' ', 'g'))) <> ''
        UNION
        SELECT DISTINCT customer_id, 'n:' || lower(trim(regexp_replace(full_name, '\s+', ' ', 'g'))) || chr(0) || postcode FROM stg_c
        WHERE lower(trim(regexp_replace(full_name, '\s+', ' ', 'g'))) <> '' AND postcode <> ''
    ),
    links AS (
        SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM edges a JOIN edges b ON a.k = b.k
    ),
    reach(src, dst) AS (
        SELECT customer_id, customer_id FROM nodes
        UNION
        SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst
    ),
    comp AS (SELECT src AS customer_id, min(dst) AS household_id FROM reach GROUP BY src)
    SELECT customer_id, household_id, count(*) OVER (PARTITION BY household_id) AS household_size FROM comp
)

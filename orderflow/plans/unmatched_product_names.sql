-- with shop_facts
WITH sl AS (
    SELECT o.order_id, pe.key AS product_name, CAST(qe.qty AS INTEGER) AS quantity, pe.price * CAST(qe.qty AS INTEGER) AS line_total
    FROM stg_o o JOIN pe ON pe.rid = o.rid JOIN qe ON qe.rid = o.rid AND qe.key = pe.key
    LEFT JOIN stg_p c ON c.product_name = pe.key
    WHERE c.product_id IS NULL
),
norm AS (SELECT lower(trim(regexp_replace(product_name, '\s+', ' ', 'g'))) AS k, min(product_id) AS pid
         FROM stg_p WHERE product_name IS NOT NULL GROUP BY 1)
SELECT sl.product_name, count(*) AS lines, count(DISTINCT sl.order_id) AS orders, sum(sl.quantity) AS units,
       CAST(sum(sl.line_total) AS DOUBLE) AS revenue, any_value(norm.pid) AS suggested_product_id
FROM sl LEFT JOIN norm ON norm.k = lower(trim(regexp_replace(sl.product_name, '\s+', ' ', 'g')))
GROUP BY sl.product_name

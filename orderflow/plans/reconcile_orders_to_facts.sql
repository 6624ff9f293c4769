WITH o AS (SELECT row_number() OVER () AS rid, * FROM raw_orders),
pe AS (
    SELECT o.rid, e.key, CAST(CAST(e.value AS VARCHAR) AS DECIMAL(10, 2)) AS price FROM o, json_each(o.order_products) AS e
    QUALIFY row_number() OVER (PARTITION BY o.rid, e.key ORDER BY e.id DESC) = 1
),
qe AS (
    SELECT o.rid, e.key, CAST(CAST(e.value AS VARCHAR) AS DECIMAL(10, 0)) AS qty FROM o, json_each(o.order_quantity) AS e
    QUALIFY row_number() OVER (PARTITION BY o.rid, e.key ORDER BY e.id DESC) = 1
),
both_sides AS (
    SELECT coalesce(pe.rid, qe.rid) AS rid, count(*) FILTER (pe.key IS NULL OR qe.key IS NULL) AS lost,
           sum(price * CAST(qty AS INTEGER)) AS value,
           string_agg(coalesce(pe.key, qe.key) || '=' || coalesce(CAST(price AS VARCHAR), '-') || 'x' || coalesce(CAST(qty AS VARCHAR), '-'),
                      chr(1) ORDER BY coalesce(pe.key, qe.key)) AS content
    FROM pe FULL JOIN qe ON qe.rid = pe.rid AND qe.key = pe.key GROUP BY 1
),
typed AS (
    SELECT o.rid, o.id, b.value, coalesce(b.lost, 0) AS lost,
           (CAST(o.created_date AS TIMESTAMP), o.customer_id, o.order_products IS NULL, o.order_quantity IS NULL, b.content) AS content
    FROM o LEFT JOIN both_sides b ON b.rid = o.rid
),
decided AS (
    SELECT t.*, CASE WHEN t.id IS NULL THEN 'no_id' WHEN v.versions > 1 THEN 'refused'
                     WHEN row_number() OVER (PARTITION BY t.id ORDER BY t.rid) > 1 THEN 'repeat'
                     WHEN t.value IS NULL THEN 'no_lines' ELSE 'loaded' END AS outcome
    FROM typed t LEFT JOIN (SELECT id, count(DISTINCT content) AS versions FROM typed GROUP BY id) v ON v.id = t.id
)
SELECT x.outcome, count(d.rid) AS row_count, count(DISTINCT d.id) AS order_ids,
       CAST(coalesce(sum(d.value), 0) AS DOUBLE) AS value, CAST(coalesce(sum(d.lost), 0) AS BIGINT) AS lost_keys
FROM (SELECT unnest(['no_id', 'refused', 'repeat', 'no_lines', 'loaded']) AS outcome) x LEFT JOIN decided d ON d.outcome = x.outcome
GROUP BY x.outcome

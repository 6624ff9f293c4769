-- with shop_facts
SELECT DISTINCT o.order_id, pe.key AS product_name, 'price_only' AS side
FROM stg_o o JOIN pe ON pe.rid = o.rid WHERE NOT EXISTS (SELECT 1 FROM qe WHERE qe.rid = o.rid AND qe.key = pe.key)
UNION
SELECT DISTINCT o.order_id, qe.key, 'quantity_only'
FROM stg_o o JOIN qe ON qe.rid = o.rid WHERE NOT EXISTS (SELECT 1 FROM pe WHERE pe.rid = o.rid AND pe.key = qe.key)

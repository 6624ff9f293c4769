-- with landing_docs
SELECT file_name,
       coalesce(json_extract_string(body, '$.id'), '') AS order_id,
       coalesce(json_extract_string(body, '$.created_at'), '') AS created_date,
       coalesce(json_extract_string(body, '$.customer_id'), '') AS customer_id,
       coalesce((SELECT map_from_entries(list(struct_pack(k := e.key, v := CAST(e.value AS DOUBLE)) ORDER BY e.id))
                 FROM json_each(json_extract(body, '$.order_products')) e), MAP {}) AS order_products,
       coalesce((SELECT map_from_entries(list(struct_pack(k := e.key, v := CAST(e.value AS DOUBLE)) ORDER BY e.id))
                 FROM json_each(json_extract(body, '$.order_quantity')) e), MAP {}) AS order_quantity
FROM outcomes WHERE entity = 'order' AND outcome IN ('loaded', 'duplicate')

-- with change_rows
SELECT * FROM (
SELECT order_id, created_date, customer_id, order_products, order_quantity, op, make_timestamp(ts_ms * 1000) AS changed_at
FROM (SELECT * FROM feed WHERE ts_ms <= 1780272000000 QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_offset DESC) = 1)
WHERE op <> 'd'
)

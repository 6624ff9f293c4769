-- with change_rows
SELECT * FROM (
SELECT order_id, count(*) AS changes, arg_min(op, log_offset) AS first_op, arg_max(op, log_offset) AS last_op,
       make_timestamp(arg_min(ts_ms, log_offset) * 1000) AS first_at, make_timestamp(arg_max(ts_ms, log_offset) * 1000) AS last_at,
       bool_or(op = 'd') AS deleted, count(DISTINCT customer_id) AS customers
FROM feed GROUP BY order_id
)

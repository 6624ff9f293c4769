-- with shop_facts
SELECT * FROM (
SELECT id, created_date, customer_id, product, quantity, value FROM fact_order_line
)

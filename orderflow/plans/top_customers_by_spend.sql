-- with shop_facts
SELECT * FROM (
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank, customer_id, total_spent, orders
FROM clv WHERE total_spent IS NOT NULL QUALIFY rank <= 100
)

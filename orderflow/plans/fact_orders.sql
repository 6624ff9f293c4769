-- with shop_facts
SELECT * FROM (
SELECT id, created_date, customer_id, full_address, street_number, street_name, city, postcode, state, cost FROM fact_orders
)

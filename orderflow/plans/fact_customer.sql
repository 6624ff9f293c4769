-- with shop_facts
SELECT * FROM (
SELECT id, created_time, full_name, salutation, first_name, last_name, full_address, street_number, street_name, city, postcode, state FROM fact_customer
)

-- with shop_facts
SELECT * FROM (
SELECT customer_id, id, created_date,
       CAST(row_number() OVER w AS INTEGER) AS order_number,
       (epoch_us(created_date) - epoch_us(lag(created_date) OVER w)) / 86400e6 AS days_since_previous
FROM fact_orders WHERE customer_id IS NOT NULL AND created_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY created_date, id)
)

WITH picks AS (SELECT DISTINCT * FROM cart_picks)
SELECT order_ref, count(*) AS picks, count(DISTINCT product_name) AS products,
       min(picked_at) AS first_pick, max(picked_at) AS last_pick,
       (epoch_us(max(picked_at)) - epoch_us(min(picked_at))) / 60e6 AS build_minutes
FROM picks GROUP BY order_ref

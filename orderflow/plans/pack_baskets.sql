WITH latest AS (
    SELECT order_ref, product_name, arg_max(struct_pack(p := unit_price, q := quantity),
           struct_pack(s := seq, t := picked_at, p := unit_price, q := coalesce(quantity, -2147483648))) AS pick
    FROM cart_picks WHERE product_name IS NOT NULL GROUP BY order_ref, product_name
),
refs AS (SELECT order_ref, max(customer_id) AS customer_id FROM cart_picks GROUP BY order_ref)
SELECT r.order_ref, r.customer_id,
       coalesce((SELECT map_from_entries(list(struct_pack(k := l.product_name, v := l.pick.p))) FROM latest l WHERE l.order_ref = r.order_ref), MAP {}) AS order_products,
       coalesce((SELECT map_from_entries(list(struct_pack(k := l.product_name, v := l.pick.q))) FROM latest l WHERE l.order_ref = r.order_ref), MAP {}) AS order_quantity,
       CAST((SELECT count(*) FROM latest l WHERE l.order_ref = r.order_ref) AS INTEGER) AS n_products
FROM refs r

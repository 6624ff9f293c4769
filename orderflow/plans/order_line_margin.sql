-- with shop_facts
SELECT date_trunc('month', l.created_date)::DATE AS month, p.category, count(*) AS lines,
       count(*) FILTER (p.list_price IS NULL) AS unlisted_lines,
       CAST(coalesce(sum(l.line_total) FILTER (p.list_price IS NULL), 0) AS DOUBLE) AS unlisted_revenue,
       CAST(coalesce(sum(p.list_price * l.quantity), 0) AS DOUBLE) AS list_value,
       CAST(coalesce(sum(p.list_price * l.quantity - l.line_total), 0) AS DOUBLE) AS discount,
       CAST(coalesce(sum(l.line_total) FILTER (p.list_price IS NOT NULL), 0) AS DOUBLE) AS revenue
FROM fact_order_line l
LEFT JOIN (SELECT product_name, min(category) AS category, max(price) AS list_price FROM stg_p GROUP BY product_name) p
    ON p.product_name = l.product
WHERE l.created_date IS NOT NULL
GROUP BY 1, 2

-- with shop_facts
WITH bought AS (
  SELECT DISTINCT customer_id, product FROM fact_order_line WHERE customer_id <> ''
), together AS (
  SELECT a.product, b.product AS other, count(*) AS customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product <> b.product GROUP BY ALL
), scored AS (
  SELECT customer_id, other AS product, CAST(sum(customers) AS BIGINT) AS score
  FROM bought JOIN together USING (product)
  WHERE other IN (SELECT trim(product_name, ' ') FROM products WHERE product_name IS NOT NULL) GROUP BY ALL
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product) AS INTEGER) AS rank, product, score
FROM scored ANTI JOIN bought USING (customer_id, product) QUALIFY rank <= 10

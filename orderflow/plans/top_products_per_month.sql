-- with shop_facts
SELECT month, CAST(rank AS INTEGER) AS rank, product, revenue, units FROM (
    SELECT month, product, CAST(rev AS DOUBLE) AS revenue, units,
           row_number() OVER (PARTITION BY month ORDER BY rev DESC, product) AS rank
    FROM (SELECT date_trunc('month', created_date)::DATE AS month, product, sum(line_total) AS rev, sum(quantity) AS units
          FROM fact_order_line WHERE created_date IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 5

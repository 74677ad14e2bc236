WITH r AS (SELECT product, CAST(COALESCE(SUM(unit_price * quantity), 0) AS DOUBLE) AS total_revenue
           FROM order_log WHERE product IS NOT NULL GROUP BY product)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product) AS INTEGER) AS rank, product, total_revenue
FROM r ORDER BY rank LIMIT 10

SELECT product, CAST(COALESCE(SUM(unit_price * quantity), 0) AS DOUBLE) AS total_revenue
FROM order_log WHERE product IS NOT NULL GROUP BY product

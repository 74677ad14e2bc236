SELECT product, CAST(COUNT(*) AS BIGINT) AS order_count FROM order_log WHERE product IS NOT NULL
GROUP BY product ORDER BY order_count DESC, product

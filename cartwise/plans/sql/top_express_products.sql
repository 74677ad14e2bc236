SELECT product, CAST(COUNT(*) AS BIGINT) AS express_order_count
FROM order_log WHERE lower(ship_mode) = 'same day' AND product IS NOT NULL
GROUP BY product ORDER BY express_order_count DESC, product LIMIT 10

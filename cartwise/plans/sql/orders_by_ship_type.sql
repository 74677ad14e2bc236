WITH c AS (SELECT ship_type, COUNT(*) AS n FROM order_log WHERE ship_type IS NOT NULL GROUP BY ship_type)
SELECT ship_type, CAST(n AS BIGINT) AS order_count,
       round_even(CAST(n AS DOUBLE) / (SELECT SUM(n) FROM c) * 100 * 100, 0) / 100 AS percentage
FROM c ORDER BY order_count DESC, ship_type

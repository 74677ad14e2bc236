WITH c AS (SELECT ship_mode, COUNT(*) AS n FROM order_log WHERE ship_mode IS NOT NULL GROUP BY ship_mode)
SELECT ship_mode, CAST(n AS BIGINT) AS order_count,
       round_even(CAST(n AS DOUBLE) / (SELECT SUM(n) FROM c) * 100 * 100, 0) / 100 AS percentage
FROM c ORDER BY order_count DESC, ship_mode

SELECT ship_mode, method_of_payment, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(COALESCE(SUM(unit_price * quantity), 0) AS DOUBLE) AS total_revenue
FROM order_log WHERE ship_mode IS NOT NULL AND method_of_payment IS NOT NULL GROUP BY 1, 2

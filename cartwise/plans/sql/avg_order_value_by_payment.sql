WITH t AS (SELECT method_of_payment, unit_price * quantity AS rev FROM order_log WHERE method_of_payment IS NOT NULL)
SELECT method_of_payment, round_even(CAST(SUM(rev) AS DOUBLE) / COUNT(rev) * 100, 0) / 100 AS avg_order_value
FROM t GROUP BY method_of_payment

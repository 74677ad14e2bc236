SELECT MIN(seq) AS first_seq, MAX(seq) AS last_seq, CAST(COUNT(*) AS BIGINT) AS copies
FROM order_log
GROUP BY first_name, last_name, product, category, sub_category, quantity, unit_price, production_price,
         method_of_payment, ship_mode, ship_type, order_datetime
HAVING COUNT(*) >= 2

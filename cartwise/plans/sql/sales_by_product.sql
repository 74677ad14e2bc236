SELECT product,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(SUM(unit_price * quantity), 0) AS DOUBLE) AS total_revenue,
       CAST(arg_min(unit_price, seq) FILTER (WHERE unit_price IS NOT NULL) AS DOUBLE) AS unit_price
FROM order_log WHERE product IS NOT NULL GROUP BY product

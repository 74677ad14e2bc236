SELECT category, sub_category, product,
       arg_min(unit_price, seq) FILTER (WHERE unit_price IS NOT NULL) AS first_unit_price,
       arg_max(unit_price, seq) FILTER (WHERE unit_price IS NOT NULL) AS last_unit_price,
       arg_max(production_price, seq) FILTER (WHERE production_price IS NOT NULL) AS last_production_price
FROM order_log WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL
GROUP BY 1, 2, 3

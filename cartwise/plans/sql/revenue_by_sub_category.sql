SELECT category, sub_category,
       round_even(CAST(COALESCE(SUM(unit_price * quantity), 0) AS DOUBLE) * 100, 0) / 100 AS total_revenue
FROM order_log WHERE category IS NOT NULL AND sub_category IS NOT NULL GROUP BY 1, 2

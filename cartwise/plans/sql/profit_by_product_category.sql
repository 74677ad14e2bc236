WITH g AS (
  SELECT category, sub_category, product,
         COALESCE(SUM(production_price * quantity), 0) AS cost,
         COALESCE(SUM(unit_price * quantity), 0) AS rev
  FROM order_log WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT category, sub_category, product,
       round_even(CAST(cost AS DOUBLE) * 100, 0) / 100 AS total_cost,
       round_even(CAST(rev AS DOUBLE) * 100, 0) / 100 AS total_revenue,
       round_even(CAST(rev - cost AS DOUBLE) * 100, 0) / 100 AS profit
FROM g

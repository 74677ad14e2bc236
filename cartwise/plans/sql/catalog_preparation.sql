WITH s AS (
  SELECT category, sub_category, product, quantity,
         CASE WHEN quantity <> 0 THEN sales / CAST(quantity AS DOUBLE) END AS unit_price
  FROM sales_rows WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL),
g AS (SELECT category, sub_category, product, MAX(quantity) AS max_order_quantity,
             round_even(AVG(unit_price) * 100, 0) / 100 AS price FROM s GROUP BY 1, 2, 3)
SELECT category, sub_category, product, max_order_quantity, price,
       CAST(100 * max_order_quantity AS BIGINT) AS warehouse_quantity,
       round_even(price * 0.75 * 100, 0) / 100 AS production_price
FROM g

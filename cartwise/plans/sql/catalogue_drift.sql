WITH s AS (
  SELECT category, sub_category, product, quantity,
         CASE WHEN quantity <> 0 THEN sales / CAST(quantity AS DOUBLE) END AS unit_price
  FROM sales_rows WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL),
g AS (SELECT category, sub_category, product, MAX(quantity) AS prepared_max_quantity,
             round_even(AVG(unit_price) * 100, 0) / 100 AS prepared_price FROM s GROUP BY 1, 2, 3)
SELECT g.category, g.sub_category, g.product, g.prepared_price, m.price AS master_price,
       g.prepared_max_quantity, m.max_order_quantity AS master_max_quantity,
       round_even(g.prepared_price * 100, 0) <> round_even(m.price * 100, 0) AS price_changed
FROM g JOIN product_master m USING (category, sub_category, product)

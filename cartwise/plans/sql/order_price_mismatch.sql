WITH j AS (
  SELECT o.category, o.sub_category, o.product, o.unit_price, m.price AS catalogue_price
  FROM order_log o JOIN product_master m USING (category, sub_category, product)
  WHERE o.unit_price IS NOT NULL AND m.price IS NOT NULL),
g AS (
  SELECT category, sub_category, product, ANY_VALUE(catalogue_price) AS catalogue_price,
         CAST(COUNT(*) AS BIGINT) AS priced_orders,
         CAST(COUNT(*) FILTER (WHERE unit_price * 100 <> round_even(catalogue_price * 100, 0)) AS BIGINT) AS mismatched_orders,
         MIN(unit_price) AS min_unit_price, MAX(unit_price) AS max_unit_price
  FROM j GROUP BY 1, 2, 3)
SELECT * FROM g WHERE mismatched_orders > 0

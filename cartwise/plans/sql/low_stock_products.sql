WITH o AS (SELECT category, sub_category, product, SUM(quantity) AS u, COUNT(*) AS n FROM order_log GROUP BY 1, 2, 3)
SELECT m.category, m.sub_category, m.product, m.warehouse_quantity, m.max_order_quantity,
       CAST(COALESCE(o.u, 0) AS BIGINT) AS ordered_units, CAST(COALESCE(o.n, 0) AS BIGINT) AS ordered_rows
FROM product_master m LEFT JOIN o USING (category, sub_category, product)
WHERE m.warehouse_quantity IS NOT NULL AND m.warehouse_quantity < 100

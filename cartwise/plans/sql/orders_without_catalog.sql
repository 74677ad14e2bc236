SELECT o.seq, CASE WHEN o.category IS NULL OR o.sub_category IS NULL OR o.product IS NULL THEN 'null_key'
                   ELSE 'unknown_product' END AS reason
FROM order_log o
LEFT JOIN product_master m ON o.category = m.category AND o.sub_category = m.sub_category AND o.product = m.product
WHERE m.product IS NULL

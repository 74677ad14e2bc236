SELECT category, sub_category, product, CAST(COUNT(*) AS BIGINT) AS restock_count,
       CAST(COALESCE(SUM(new_warehouse_quantity - old_warehouse_quantity), 0) AS BIGINT) AS total_refill,
       MIN(old_warehouse_quantity) AS min_old_level,
       CAST(COUNT(*) FILTER (WHERE new_warehouse_quantity < 100) AS BIGINT) AS low_restocks
FROM warehouse_log WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL
GROUP BY 1, 2, 3

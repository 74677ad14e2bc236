WITH r AS (SELECT category, sub_category, product, CAST(COALESCE(SUM(unit_price * quantity), 0) AS DOUBLE) AS total_revenue
           FROM order_log WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY category, sub_category ORDER BY total_revenue DESC, product) AS INTEGER) AS rank FROM r)
SELECT category, sub_category, rank, product, total_revenue FROM k WHERE rank <= 3

WITH r AS (SELECT first_name, last_name, CAST(COALESCE(SUM(unit_price * quantity), 0) AS DOUBLE) AS total_revenue
           FROM order_log WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, first_name, last_name) AS INTEGER) AS rank,
       first_name, last_name, total_revenue
FROM r ORDER BY rank LIMIT 10

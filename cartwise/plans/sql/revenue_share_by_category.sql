WITH r AS (SELECT category, COALESCE(SUM(unit_price * quantity), 0) AS rev
           FROM order_log WHERE category IS NOT NULL GROUP BY category)
SELECT category, CAST(rev AS DOUBLE) AS total_revenue,
       CASE WHEN (SELECT SUM(rev) FROM r) = 0 THEN NULL
            ELSE round_even(CAST(rev AS DOUBLE) / CAST((SELECT SUM(rev) FROM r) AS DOUBLE) * 100 * 100, 0) / 100 END AS percentage
FROM r

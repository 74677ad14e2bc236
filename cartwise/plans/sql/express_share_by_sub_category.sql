WITH g AS (SELECT category, sub_category, COUNT(*) AS n, COUNT(*) FILTER (WHERE lower(ship_mode) = 'same day') AS e
           FROM order_log WHERE category IS NOT NULL AND sub_category IS NOT NULL AND ship_mode IS NOT NULL GROUP BY 1, 2)
SELECT category, sub_category, CAST(n AS BIGINT) AS order_count, CAST(e AS BIGINT) AS express_count,
       round_even(CAST(e AS DOUBLE) / n * 100 * 100, 0) / 100 AS express_share
FROM g

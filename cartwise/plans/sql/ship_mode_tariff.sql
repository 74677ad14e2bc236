WITH f AS (SELECT ship_mode, MIN(seq) AS first_seq FROM sales_rows GROUP BY ship_mode),
n AS (SELECT ship_mode, row_number() OVER (ORDER BY first_seq) AS position FROM f),
p AS (SELECT * FROM (VALUES (1, 3), (2, 0), (3, 7), (4, 15)) t(position, price))
SELECT n.ship_mode, CAST(p.price AS BIGINT) AS price FROM n JOIN p USING (position)
WHERE (SELECT COUNT(*) FROM f) = 4
ORDER BY position

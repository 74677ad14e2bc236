WITH k AS (SELECT category, sub_category, product, MIN(seq) AS first_seq, COUNT(*) AS order_count
           FROM order_log WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL
           GROUP BY 1, 2, 3)
SELECT category, sub_category, product, first_seq,
       CAST(row_number() OVER (ORDER BY first_seq) AS BIGINT) AS position, CAST(order_count AS BIGINT) AS order_count
FROM k

WITH t AS (SELECT *, CAST(date_trunc('week', CASE WHEN regexp_full_match(order_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_datetime, '%Y-%m-%dT%H:%M:%S') END) AS DATE) AS week FROM order_log),
w AS (SELECT category, sub_category, product, week, COUNT(*) AS n, COALESCE(SUM(quantity), 0) AS q, COALESCE(SUM(unit_price * quantity), 0) AS rev
      FROM t WHERE week IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL GROUP BY ALL),
k AS (SELECT category, sub_category, product, week FROM w UNION
      SELECT category, sub_category, product, CAST(week + 7 AS DATE) FROM w WHERE week < (SELECT MAX(week) FROM w))
SELECT k.category, k.sub_category, k.product, k.week AS week_start, COALESCE(a.n, 0) AS order_count, CAST(COALESCE(a.q, 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(a.rev, 0) AS DOUBLE) AS total_revenue, CAST(COALESCE(b.rev, 0) AS DOUBLE) AS previous_revenue,
       CAST(COALESCE(a.rev, 0) - COALESCE(b.rev, 0) AS DOUBLE) AS revenue_change
FROM k LEFT JOIN w a USING (category, sub_category, product, week)
LEFT JOIN w b ON b.category = k.category AND b.sub_category = k.sub_category AND b.product = k.product AND b.week = k.week - 7

WITH t AS (SELECT CAST(CASE WHEN regexp_full_match(order_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_datetime, '%Y-%m-%dT%H:%M:%S') END AS DATE) AS date, unit_price * quantity AS rev FROM order_log),
d AS (SELECT date, COALESCE(SUM(rev), 0) AS r FROM t WHERE date IS NOT NULL GROUP BY date)
SELECT date, CAST(r AS DOUBLE) AS total_revenue,
       CAST(SUM(r) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_revenue
FROM d

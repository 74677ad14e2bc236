WITH t AS (SELECT CAST(CASE WHEN regexp_full_match(order_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_datetime, '%Y-%m-%dT%H:%M:%S') END AS DATE) AS date, unit_price * quantity AS rev FROM order_log)
SELECT date, CAST(SUM(rev) AS DOUBLE) / COUNT(rev) AS avg_order_value FROM t WHERE date IS NOT NULL GROUP BY date

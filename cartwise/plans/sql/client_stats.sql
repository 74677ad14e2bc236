WITH t AS (SELECT *, CASE WHEN regexp_full_match(order_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_datetime, '%Y-%m-%dT%H:%M:%S') END AS ts FROM order_log)
SELECT first_name, last_name, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(SUM(unit_price * quantity), 0) AS DOUBLE) AS total_revenue,
       CAST(COUNT(ts) AS BIGINT) AS order_count
FROM t WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY first_name, last_name

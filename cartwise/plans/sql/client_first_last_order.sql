WITH t AS (SELECT first_name, last_name, CASE WHEN regexp_full_match(order_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_datetime, '%Y-%m-%dT%H:%M:%S') END AS ts FROM order_log WHERE first_name IS NOT NULL AND last_name IS NOT NULL)
SELECT first_name, last_name, MIN(ts) AS first_order_time, MAX(ts) AS last_order_time,
       CAST(COUNT(ts) AS BIGINT) AS dated_orders, CAST(COUNT(DISTINCT CAST(ts AS DATE)) AS BIGINT) AS active_days
FROM t GROUP BY 1, 2

WITH t AS (SELECT CAST(CASE WHEN regexp_full_match(order_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_datetime, '%Y-%m-%dT%H:%M:%S') END AS DATE) AS date, first_name, last_name FROM order_log
           WHERE first_name IS NOT NULL AND last_name IS NOT NULL)
SELECT date, CAST(COUNT(DISTINCT (first_name, last_name)) AS BIGINT) AS active_clients, CAST(COUNT(*) AS BIGINT) AS orders
FROM t WHERE date IS NOT NULL GROUP BY date

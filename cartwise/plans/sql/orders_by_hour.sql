WITH t AS (SELECT CASE WHEN regexp_full_match(order_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_datetime, '%Y-%m-%dT%H:%M:%S') END AS ts FROM order_log),
c AS (SELECT CAST(hour(ts) AS INTEGER) AS hour, COUNT(*) AS n FROM t WHERE ts IS NOT NULL GROUP BY 1)
SELECT CAST(h.hour AS INTEGER) AS hour, CAST(COALESCE(c.n, 0) AS BIGINT) AS order_count
FROM (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h LEFT JOIN c USING (hour)

WITH t AS (SELECT CASE WHEN regexp_full_match(order_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_datetime, '%Y-%m-%dT%H:%M:%S') END AS ts FROM order_log),
c AS (SELECT CAST(isodow(ts) AS INTEGER) AS weekday_number, CAST(hour(ts) AS INTEGER) AS hour, COUNT(*) AS n
      FROM t WHERE ts IS NOT NULL GROUP BY 1, 2),
s AS (SELECT CAST(d.range AS INTEGER) AS weekday_number, CAST(h.range AS INTEGER) AS hour FROM range(1, 8) d, range(24) h)
SELECT s.weekday_number, dayname(DATE '2024-01-01' + (s.weekday_number - 1)) AS weekday, s.hour,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS order_count
FROM s LEFT JOIN c USING (weekday_number, hour)

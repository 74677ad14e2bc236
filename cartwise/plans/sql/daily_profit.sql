WITH t AS (SELECT CAST(CASE WHEN regexp_full_match(order_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_datetime, '%Y-%m-%dT%H:%M:%S') END AS DATE) AS date, quantity, unit_price * quantity AS rev,
                  production_price * quantity AS cost FROM order_log)
SELECT date, CAST(COUNT(*) AS BIGINT) AS order_count, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(SUM(rev), 0) AS DOUBLE) AS total_revenue, CAST(COALESCE(SUM(cost), 0) AS DOUBLE) AS total_cost,
       CAST(COALESCE(SUM(rev), 0) - COALESCE(SUM(cost), 0) AS DOUBLE) AS profit
FROM t WHERE date IS NOT NULL GROUP BY date

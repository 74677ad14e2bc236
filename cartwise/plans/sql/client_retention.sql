WITH t AS (SELECT DISTINCT first_name, last_name, CAST(date_trunc('week', CASE WHEN regexp_full_match(order_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_datetime, '%Y-%m-%dT%H:%M:%S') END) AS DATE) AS week FROM order_log),
c AS (SELECT first_name, last_name, MIN(week) AS cohort_week FROM t WHERE week IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY ALL),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, ANY_VALUE(cohort_size) AS cohort_size, COUNT(*) AS active_clients,
       COUNT(*) / ANY_VALUE(cohort_size) AS retention
FROM t JOIN c USING (first_name, last_name) JOIN s USING (cohort_week) WHERE week IS NOT NULL GROUP BY cohort_week, week

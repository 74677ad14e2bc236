WITH s AS (SELECT first_name, last_name, COUNT(*) AS order_count,
                  trim(regexp_replace(nfc_normalize(lower(first_name)), '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS f,
                  trim(regexp_replace(nfc_normalize(lower(last_name)), '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS l
           FROM order_log WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY ALL)
SELECT first_name, last_name, order_count, first_value(first_name) OVER most AS main_first_name, first_value(last_name) OVER most AS main_last_name
FROM s
WINDOW most AS (PARTITION BY f, l ORDER BY order_count DESC, first_name, last_name)
QUALIFY COUNT(*) OVER (PARTITION BY f, l) > 1

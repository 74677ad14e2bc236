-- An empty text field reads back from CSV as null.
SELECT seq,
       NULLIF(first_name, '') AS first_name,
       NULLIF(last_name, '') AS last_name,
       NULLIF(product, '') AS product,
       NULLIF(category, '') AS category,
       NULLIF(sub_category, '') AS sub_category,
       quantity,
       unit_price,
       production_price,
       NULLIF(method_of_payment, '') AS method_of_payment,
       NULLIF(ship_mode, '') AS ship_mode,
       NULLIF(ship_type, '') AS ship_type,
       NULLIF(order_datetime, '') AS order_datetime,
       CASE WHEN regexp_full_match(NULLIF(order_datetime, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(NULLIF(order_datetime, ''), '%Y-%m-%dT%H:%M:%S') END AS order_time
FROM order_log

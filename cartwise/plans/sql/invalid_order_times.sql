SELECT seq, order_datetime FROM order_log WHERE (CASE WHEN regexp_full_match(order_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_datetime, '%Y-%m-%dT%H:%M:%S') END) IS NULL

WITH d AS (SELECT DISTINCT ON (topic, partition_id, offset_id) topic, partition_id, offset_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS payload FROM topic_messages WHERE topic = 'shop.orders'),
c AS (SELECT *, CASE WHEN payload IS NULL OR json_type(payload) <> 'OBJECT' THEN 'malformed'
            WHEN json_type(payload, '$."first_name"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."first_name"') NOT IN ('VARCHAR','NULL') THEN 'wrong_type'
            WHEN json_type(payload, '$."last_name"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."last_name"') NOT IN ('VARCHAR','NULL') THEN 'wrong_type'
            WHEN json_type(payload, '$."product"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."product"') NOT IN ('VARCHAR','NULL') THEN 'wrong_type'
            WHEN json_type(payload, '$."category"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."category"') NOT IN ('VARCHAR','NULL') THEN 'wrong_type'
            WHEN json_type(payload, '$."sub_category"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."sub_category"') NOT IN ('VARCHAR','NULL') THEN 'wrong_type'
            WHEN json_type(payload, '$."quantity"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."quantity"') NOT IN ('BIGINT','UBIGINT','NULL') THEN 'wrong_type'
            WHEN json_type(payload, '$."unit_price"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."unit_price"') NOT IN ('BIGINT','UBIGINT','DOUBLE','NULL') THEN 'wrong_type'
            WHEN json_type(payload, '$."production_price"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."production_price"') NOT IN ('BIGINT','UBIGINT','DOUBLE','NULL') THEN 'wrong_type'
            WHEN json_type(payload, '$."method_of_payment"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."method_of_payment"') NOT IN ('VARCHAR','NULL') THEN 'wrong_type'
            WHEN json_type(payload, '$."ship_mode"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."ship_mode"') NOT IN ('VARCHAR','NULL') THEN 'wrong_type'
            WHEN json_type(payload, '$."ship_type"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."ship_type"') NOT IN ('VARCHAR','NULL') THEN 'wrong_type'
            WHEN json_type(payload, '$."date_of_order"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."date_of_order"') NOT IN ('VARCHAR','NULL') THEN 'wrong_type' END AS reason FROM d),
t AS (SELECT CAST(timezone('UTC', received_at) AS TIMESTAMP) AS received,
             json_extract_string(payload, '$.date_of_order') AS dt FROM c WHERE reason IS NULL),
v AS (SELECT received, CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                            THEN try_strptime(dt, '%Y-%m-%dT%H:%M:%S') END AS ot FROM t),
l AS (SELECT CAST(received AS DATE) AS received_date,
             CAST(floor(epoch_us(received - ot) / 1000000.0) AS BIGINT) AS late FROM v WHERE ot IS NOT NULL)
SELECT received_date, CAST(COUNT(*) AS BIGINT) AS messages,
       CAST(COUNT(*) FILTER (WHERE late > 604800) AS BIGINT) AS late_messages, MAX(late) AS max_lateness_seconds
FROM l GROUP BY received_date

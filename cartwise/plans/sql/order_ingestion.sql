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
            WHEN json_type(payload, '$."date_of_order"') NOT IN ('VARCHAR','NULL') THEN 'wrong_type' END AS reason FROM d)
SELECT partition_id, offset_id,
       json_extract_string(payload, '$."first_name"') AS first_name, json_extract_string(payload, '$."last_name"') AS last_name, json_extract_string(payload, '$."product"') AS product, json_extract_string(payload, '$."category"') AS category, json_extract_string(payload, '$."sub_category"') AS sub_category, CAST(json_extract(payload, '$."quantity"') AS BIGINT) AS quantity, CAST(json_extract_string(payload, '$."unit_price"') AS DECIMAL(18,2)) AS unit_price, CAST(json_extract_string(payload, '$."production_price"') AS DECIMAL(18,2)) AS production_price, json_extract_string(payload, '$."method_of_payment"') AS method_of_payment, json_extract_string(payload, '$."ship_mode"') AS ship_mode, json_extract_string(payload, '$."ship_type"') AS ship_type, json_extract_string(payload, '$."date_of_order"') AS order_datetime
FROM c WHERE reason IS NULL

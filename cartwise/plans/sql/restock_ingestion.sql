WITH d AS (SELECT DISTINCT ON (topic, partition_id, offset_id) topic, partition_id, offset_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS payload FROM topic_messages WHERE topic = 'shop.restocks'),
c AS (SELECT *, CASE WHEN payload IS NULL OR json_type(payload) <> 'OBJECT' THEN 'malformed'
            WHEN json_type(payload, '$."category"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."category"') NOT IN ('VARCHAR','NULL') THEN 'wrong_type'
            WHEN json_type(payload, '$."sub_category"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."sub_category"') NOT IN ('VARCHAR','NULL') THEN 'wrong_type'
            WHEN json_type(payload, '$."product"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."product"') NOT IN ('VARCHAR','NULL') THEN 'wrong_type'
            WHEN json_type(payload, '$."production_price"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."production_price"') NOT IN ('BIGINT','UBIGINT','DOUBLE','NULL') THEN 'wrong_type'
            WHEN json_type(payload, '$."old_warehouse_quantity"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."old_warehouse_quantity"') NOT IN ('BIGINT','UBIGINT','NULL') THEN 'wrong_type'
            WHEN json_type(payload, '$."new_warehouse_quantity"') IS NULL THEN 'missing_field'
            WHEN json_type(payload, '$."new_warehouse_quantity"') NOT IN ('BIGINT','UBIGINT','NULL') THEN 'wrong_type' END AS reason FROM d)
SELECT partition_id, offset_id, json_extract_string(payload, '$."category"') AS category, json_extract_string(payload, '$."sub_category"') AS sub_category, json_extract_string(payload, '$."product"') AS product, CAST(json_extract_string(payload, '$."production_price"') AS DECIMAL(18,2)) AS production_price, CAST(json_extract(payload, '$."old_warehouse_quantity"') AS BIGINT) AS old_warehouse_quantity, CAST(json_extract(payload, '$."new_warehouse_quantity"') AS BIGINT) AS new_warehouse_quantity
FROM c WHERE reason IS NULL

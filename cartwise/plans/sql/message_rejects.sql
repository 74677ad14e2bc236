WITH d AS (SELECT DISTINCT ON (topic, partition_id, offset_id) topic, partition_id, offset_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS payload FROM topic_messages),
o AS (SELECT topic, partition_id, offset_id, CASE WHEN payload IS NULL OR json_type(payload) <> 'OBJECT' THEN 'malformed'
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
            WHEN json_type(payload, '$."date_of_order"') NOT IN ('VARCHAR','NULL') THEN 'wrong_type' END AS reason,
            CASE WHEN payload IS NULL OR json_type(payload) <> 'OBJECT' THEN NULL
            WHEN json_type(payload, '$."first_name"') IS NULL OR json_type(payload, '$."first_name"') NOT IN ('VARCHAR','NULL') THEN 'first_name'
            WHEN json_type(payload, '$."last_name"') IS NULL OR json_type(payload, '$."last_name"') NOT IN ('VARCHAR','NULL') THEN 'last_name'
            WHEN json_type(payload, '$."product"') IS NULL OR json_type(payload, '$."product"') NOT IN ('VARCHAR','NULL') THEN 'product'
            WHEN json_type(payload, '$."category"') IS NULL OR json_type(payload, '$."category"') NOT IN ('VARCHAR','NULL') THEN 'category'
            WHEN json_type(payload, '$."sub_category"') IS NULL OR json_type(payload, '$."sub_category"') NOT IN ('VARCHAR','NULL') THEN 'sub_category'
            WHEN json_type(payload, '$."quantity"') IS NULL OR json_type(payload, '$."quantity"') NOT IN ('BIGINT','UBIGINT','NULL') THEN 'quantity'
            WHEN json_type(payload, '$."unit_price"') IS NULL OR json_type(payload, '$."unit_price"') NOT IN ('BIGINT','UBIGINT','DOUBLE','NULL') THEN 'unit_price'
            WHEN json_type(payload, '$."production_price"') IS NULL OR json_type(payload, '$."production_price"') NOT IN ('BIGINT','UBIGINT','DOUBLE','NULL') THEN 'production_price'
            WHEN json_type(payload, '$."method_of_payment"') IS NULL OR json_type(payload, '$."method_of_payment"') NOT IN ('VARCHAR','NULL') THEN 'method_of_payment'
            WHEN json_type(payload, '$."ship_mode"') IS NULL OR json_type(payload, '$."ship_mode"') NOT IN ('VARCHAR','NULL') THEN 'ship_mode'
            WHEN json_type(payload, '$."ship_type"') IS NULL OR json_type(payload, '$."ship_type"') NOT IN ('VARCHAR','NULL') THEN 'ship_type'
            WHEN json_type(payload, '$."date_of_order"') IS NULL OR json_type(payload, '$."date_of_order"') NOT IN ('VARCHAR','NULL') THEN 'date_of_order' END AS field
      FROM d WHERE topic = 'shop.orders'),
r AS (SELECT topic, partition_id, offset_id, CASE WHEN payload IS NULL OR json_type(payload) <> 'OBJECT' THEN 'malformed'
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
            WHEN json_type(payload, '$."new_warehouse_quantity"') NOT IN ('BIGINT','UBIGINT','NULL') THEN 'wrong_type' END AS reason,
            CASE WHEN payload IS NULL OR json_type(payload) <> 'OBJECT' THEN NULL
            WHEN json_type(payload, '$."category"') IS NULL OR json_type(payload, '$."category"') NOT IN ('VARCHAR','NULL') THEN 'category'
            WHEN json_type(payload, '$."sub_category"') IS NULL OR json_type(payload, '$."sub_category"') NOT IN ('VARCHAR','NULL') THEN 'sub_category'
            WHEN json_type(payload, '$."product"') IS NULL OR json_type(payload, '$."product"') NOT IN ('VARCHAR','NULL') THEN 'product'
            WHEN json_type(payload, '$."production_price"') IS NULL OR json_type(payload, '$."production_price"') NOT IN ('BIGINT','UBIGINT','DOUBLE','NULL') THEN 'production_price'
            WHEN json_type(payload, '$."old_warehouse_quantity"') IS NULL OR json_type(payload, '$."old_warehouse_quantity"') NOT IN ('BIGINT','UBIGINT','NULL') THEN 'old_warehouse_quantity'
            WHEN json_type(payload, '$."new_warehouse_quantity"') IS NULL OR json_type(payload, '$."new_warehouse_quantity"') NOT IN ('BIGINT','UBIGINT','NULL') THEN 'new_warehouse_quantity' END AS field
      FROM d WHERE topic = 'shop.restocks')
SELECT * FROM o WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM r WHERE reason IS NOT NULL

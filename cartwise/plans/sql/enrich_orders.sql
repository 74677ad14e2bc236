SELECT o.seq, m.price AS catalogue_price, m.production_price AS catalogue_production_price,
       m.max_order_quantity, sm.price AS ship_mode_price, st.price AS ship_type_price
FROM order_log o
JOIN product_master m USING (category, sub_category, product)
JOIN (SELECT name, price FROM ship_tariffs WHERE kind = 'ship_mode') sm ON o.ship_mode = sm.name
JOIN (SELECT name, price FROM ship_tariffs WHERE kind = 'ship_type') st ON o.ship_type = st.name

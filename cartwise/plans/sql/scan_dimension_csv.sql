SELECT category, sub_category, product, max_order_quantity, price, warehouse_quantity, production_price
FROM product_master

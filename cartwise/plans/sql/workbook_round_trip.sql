SELECT row_number() OVER (ORDER BY seq) AS position, nullif(ship_mode, '') AS ship_mode, nullif(category, '') AS category,
       nullif(sub_category, '') AS sub_category, nullif(product, '') AS product, sales, quantity
FROM sales_rows

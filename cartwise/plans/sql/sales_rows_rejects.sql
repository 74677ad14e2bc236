WITH f AS (
  SELECT *, MIN(seq) OVER (PARTITION BY row_id, order_id, order_date, ship_mode, customer_id, segment, category,
                                        sub_category, product, sales, quantity, discount, profit) AS first_seq
  FROM sales_rows),
r AS (
  SELECT seq, CASE WHEN category IS NULL OR sub_category IS NULL OR product IS NULL THEN 'null_key'
                   WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
                   WHEN sales IS NULL THEN 'null_sales'
                   WHEN seq > first_seq THEN 'repeated_row' END AS reason
  FROM f)
SELECT seq, reason FROM r WHERE reason IS NOT NULL

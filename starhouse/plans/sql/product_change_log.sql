-- product_change_log: expected answer in DuckDB SQL over the tables as views
WITH l AS (
  SELECT *, lag(product_pk) OVER w AS old_pk, lag(product_line) OVER w AS old_line,
         lag(suggested_retail_price) OVER w AS old_retail, lag(price_each) OVER w AS old_price
  FROM dim_products WINDOW w AS (PARTITION BY product_code ORDER BY start_date NULLS FIRST, product_pk NULLS FIRST))
SELECT product_code, start_date AS changed_on, old_pk, product_pk AS new_pk, 'product_line' AS column_name, old_line AS old_value, product_line AS new_value FROM l WHERE old_pk IS NOT NULL AND product_line IS DISTINCT FROM old_line
UNION ALL
SELECT product_code, start_date, old_pk, product_pk, 'suggested_retail_price', old_retail::varchar, suggested_retail_price::varchar FROM l WHERE old_pk IS NOT NULL AND suggested_retail_price IS DISTINCT FROM old_retail
UNION ALL
SELECT product_code, start_date, old_pk, product_pk, 'price_each', old_price::varchar, price_each::varchar FROM l WHERE old_pk IS NOT NULL AND price_each IS DISTINCT FROM old_price

-- expire_latest_products: expected answer in DuckDB SQL over the tables as views
WITH latest AS (
  SELECT product_code, max(product_pk) AS pk FROM dim_products WHERE end_date = DATE '9999-12-31' GROUP BY product_code),
target AS (
  SELECT l.pk FROM latest l WHERE l.product_code IN (SELECT product_code FROM staging_sales WHERE product_code IS NOT NULL))
SELECT product_pk, product_code, product_line, suggested_retail_price, price_each, start_date, end_date, CASE WHEN product_pk IN (SELECT pk FROM target) THEN false ELSE is_current END AS is_current
FROM dim_products

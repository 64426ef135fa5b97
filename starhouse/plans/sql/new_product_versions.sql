-- new_product_versions: expected answer in DuckDB SQL over the tables as views
WITH m AS (SELECT DISTINCT rtrim(product_code) AS product_code, rtrim(product_line) AS product_line, suggested_retail_price, price_each FROM staging_sales)
SELECT * FROM m WHERE NOT EXISTS (
  SELECT 1 FROM dim_products d WHERE d.is_current
    AND rtrim(d.product_code) = m.product_code AND rtrim(d.product_line) = m.product_line
    AND d.suggested_retail_price = m.suggested_retail_price AND d.price_each = m.price_each)

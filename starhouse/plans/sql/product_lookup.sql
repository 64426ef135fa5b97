-- product_lookup: expected answer in DuckDB SQL over the tables as views
SELECT s.sales_sk, d.product_pk AS product_fk FROM staging_sales s
LEFT JOIN dim_products d ON rtrim(s.product_code) = rtrim(d.product_code) AND rtrim(s.product_line) = rtrim(d.product_line)
  AND s.suggested_retail_price = d.suggested_retail_price AND s.price_each = d.price_each

-- distinct_product_tuples: expected answer in DuckDB SQL over the tables as views
SELECT rtrim(product_code) AS product_code, rtrim(product_line) AS product_line, suggested_retail_price, price_each, count(*) AS lines
FROM staging_sales GROUP BY ALL

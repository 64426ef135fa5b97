-- top_products_per_line: expected answer in DuckDB SQL over the tables as views
WITH q AS (
  SELECT product_line, product_code, CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS quantity
  FROM staging_sales WHERE product_line IS NOT NULL AND product_code IS NOT NULL
  GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_line ORDER BY quantity DESC, product_code) AS INTEGER) AS rank FROM q)
SELECT product_line, rank, product_code, quantity FROM r WHERE rank <= 5

-- product_line_share: expected answer in DuckDB SQL over the tables as views
WITH p AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, product_line,
         CAST(sum(sales) AS DECIMAL(20,2)) AS sales
  FROM staging_sales
  WHERE order_date IS NOT NULL AND product_line IS NOT NULL AND sales IS NOT NULL
  GROUP BY ALL)
SELECT year, product_line, sales,
       CAST(sales AS DOUBLE) / nullif(CAST(sum(sales) OVER (PARTITION BY year) AS DOUBLE), 0) AS share
FROM p

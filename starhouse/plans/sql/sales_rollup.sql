-- sales_rollup: expected answer in DuckDB SQL over the tables as views
WITH f AS (
  SELECT CAST(order_date_fk // 10000 AS INTEGER) AS year,
         CAST(((order_date_fk // 100) % 100 + 2) // 3 AS INTEGER) AS quarter,
         CAST((order_date_fk // 100) % 100 AS INTEGER) AS month, sales
  FROM fact_sales WHERE order_date_fk IS NOT NULL)
SELECT 3 AS level, year, quarter, month, CAST(sum(sales) AS DECIMAL(20,2)) AS sales, count(*) AS lines FROM f GROUP BY year, quarter, month
UNION ALL
SELECT 2, year, quarter, NULL, CAST(sum(sales) AS DECIMAL(20,2)), count(*) FROM f GROUP BY year, quarter
UNION ALL
SELECT 1, year, NULL, NULL, CAST(sum(sales) AS DECIMAL(20,2)), count(*) FROM f GROUP BY year
UNION ALL
SELECT 0, NULL, NULL, NULL, CAST(sum(sales) AS DECIMAL(20,2)), count(*) FROM f

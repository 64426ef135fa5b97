-- top_customers: expected answer in DuckDB SQL over the tables as views
WITH y AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, customer_id,
         CAST(coalesce(sum(sales), 0) AS DECIMAL(20,2)) AS sales
  FROM staging_sales WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY sales DESC, customer_id) AS INTEGER) AS rank FROM y)
SELECT year, rank, customer_id, sales FROM r WHERE rank <= 10

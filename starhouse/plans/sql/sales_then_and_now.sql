-- sales_then_and_now: expected answer in DuckDB SQL over the tables as views
WITH lines AS (SELECT customer_id, rtrim(country, ' ') AS country, rtrim(city, ' ') AS city, load_date, sales_sk, sales FROM staging_sales),
latest AS (
  SELECT customer_id, country AS now_country, city AS now_city FROM lines
  WHERE customer_id IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC NULLS LAST, sales_sk DESC NULLS LAST) = 1),
sides AS (
  SELECT country, city, sales AS sales_then, NULL AS sales_now FROM lines
  UNION ALL
  SELECT CASE WHEN latest.customer_id IS NULL THEN country ELSE now_country END, CASE WHEN latest.customer_id IS NULL THEN city ELSE now_city END, NULL, sales
  FROM lines LEFT JOIN latest USING (customer_id))
SELECT country, city, coalesce(sum(sales_then), 0)::decimal(20,2) AS sales_then, coalesce(sum(sales_now), 0)::decimal(20,2) AS sales_now
FROM sides GROUP BY country, city

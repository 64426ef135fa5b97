-- fact_reconcile: expected answer in DuckDB SQL over the tables as views
WITH s AS (
  SELECT load_date, count(*) AS staging_rows, CAST(coalesce(sum(sales), 0) AS DECIMAL(20,2)) AS staging_sales
  FROM staging_sales GROUP BY load_date),
sk AS (SELECT sales_sk, min(load_date) AS load_date FROM staging_sales GROUP BY sales_sk),
f AS (
  SELECT sk.load_date, count(*) AS fact_rows, count(DISTINCT f.sales_sk) AS fact_keys,
         CAST(coalesce(sum(f.sales), 0) AS DECIMAL(20,2)) AS fact_sales
  FROM fact_sales f LEFT JOIN sk ON sk.sales_sk = f.sales_sk GROUP BY sk.load_date),
m AS (
  SELECT load_date, count(*) AS missing FROM staging_sales s
  WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.sales_sk = s.sales_sk) GROUP BY load_date),
d AS (SELECT load_date FROM s UNION SELECT load_date FROM f)
SELECT d.load_date,
       CAST(coalesce(s.staging_rows, 0) AS BIGINT) AS staging_rows,
       CAST(coalesce(s.staging_sales, 0) AS DECIMAL(20,2)) AS staging_sales,
       CAST(coalesce(f.fact_rows, 0) AS BIGINT) AS fact_rows,
       CAST(coalesce(f.fact_keys, 0) AS BIGINT) AS fact_keys,
       CAST(coalesce(f.fact_sales, 0) AS DECIMAL(20,2)) AS fact_sales,
       CAST(coalesce(m.missing, 0) AS BIGINT) AS missing
FROM d LEFT JOIN s ON s.load_date IS NOT DISTINCT FROM d.load_date
LEFT JOIN f ON f.load_date IS NOT DISTINCT FROM d.load_date
LEFT JOIN m ON m.load_date IS NOT DISTINCT FROM d.load_date

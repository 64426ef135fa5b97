-- new_customers_per_month: expected answer in DuckDB SQL over the tables as views
WITH r AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sales
  FROM staging_sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(month) AS month FROM r GROUP BY customer_id)
SELECT f.month, count(DISTINCT f.customer_id) AS customers,
       CAST(coalesce(sum(r.sales), 0) AS DECIMAL(20,2)) AS first_sales
FROM f JOIN r ON r.customer_id = f.customer_id AND r.month = f.month
GROUP BY f.month

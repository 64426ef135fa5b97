-- fact_point_in_time: expected answer in DuckDB SQL over the tables as views
SELECT s.sales_sk,
  (SELECT d.customer_pk FROM dim_customers d
   WHERE d.customer_id = s.customer_id AND d.start_date <= s.order_date AND s.order_date < d.end_date
   ORDER BY d.start_date DESC, d.customer_pk DESC LIMIT 1) AS customer_fk
FROM staging_sales s

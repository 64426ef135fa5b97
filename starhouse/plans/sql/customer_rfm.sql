-- customer_rfm: expected answer in DuckDB SQL over the tables as views
SELECT customer_id,
       CAST(DATE '2024-01-01' - max(order_date) AS INTEGER) AS recency_days,
       count(DISTINCT order_number) AS orders,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(20,2)) AS monetary
FROM staging_sales
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date < DATE '2024-01-01'
GROUP BY customer_id

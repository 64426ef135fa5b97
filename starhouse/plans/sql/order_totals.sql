-- order_totals: expected answer in DuckDB SQL over the tables as views
SELECT order_number, count(*) AS lines,
       CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(20,2)) AS sales,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT customer_id) AS customers
FROM staging_sales WHERE order_number IS NOT NULL
GROUP BY ALL

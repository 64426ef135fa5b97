-- sales_by_month_country: expected answer in DuckDB SQL over the tables as views
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, country,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(20,2)) AS sales,
       CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS quantity,
       count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_id) AS customers
FROM staging_sales WHERE order_date IS NOT NULL
GROUP BY ALL

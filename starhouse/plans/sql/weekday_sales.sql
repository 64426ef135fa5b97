-- weekday_sales: expected answer in DuckDB SQL over the tables as views
SELECT CAST(dayofweek(order_date) AS INTEGER) AS day_of_week,
       dayofweek(order_date) NOT IN (0, 6) AS is_weekday,
       count(*) AS lines,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(20,2)) AS sales,
       CAST(sum(sales) AS DOUBLE) / nullif(count(sales), 0) AS avg_line_sales
FROM staging_sales WHERE order_date IS NOT NULL
GROUP BY ALL

-- star_summary: expected answer in DuckDB SQL over the tables as views
SELECT CAST(f.order_date_fk // 10000 AS INTEGER) AS year,
       CAST(((f.order_date_fk // 100) % 100 + 2) // 3 AS INTEGER) AS quarter,
       p.product_line, c.territory,
       CAST(sum(f.sales) AS DECIMAL(20,2)) AS sales,
       CAST(sum(f.quantity_ordered) AS BIGINT) AS quantity,
       count(*) AS lines
FROM fact_sales f
LEFT JOIN dim_products p ON p.product_pk = f.product_fk
LEFT JOIN dim_customers c ON c.customer_pk = f.customer_fk
GROUP BY ALL

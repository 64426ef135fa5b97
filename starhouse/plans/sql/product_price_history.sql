-- product_price_history: expected answer in DuckDB SQL over the tables as views
SELECT product_code, price_each, min(order_date) AS first_seen, max(order_date) AS last_seen,
       count(*) AS lines, CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS quantity
FROM staging_sales
WHERE product_code IS NOT NULL AND price_each IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL

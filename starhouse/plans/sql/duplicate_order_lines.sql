-- duplicate_order_lines: expected answer in DuckDB SQL over the tables as views
SELECT order_number, order_line_number, count(*) AS rows, count(DISTINCT load_date) AS load_dates
FROM staging_sales
WHERE order_number IS NOT NULL AND order_line_number IS NOT NULL
GROUP BY ALL HAVING count(*) > 1

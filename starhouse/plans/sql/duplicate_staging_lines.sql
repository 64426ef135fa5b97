-- duplicate_staging_lines: expected answer in DuckDB SQL over the tables as views
SELECT min(sales_sk) AS first_sk, count(*) AS copies
FROM staging_sales GROUP BY order_date, ship_date, order_number, order_line_number, product_code, product_line, suggested_retail_price, customer_id, customer_name, city, country, territory, contact_lastname, contact_firstname, quantity_ordered, price_each, sales, status HAVING count(*) > 1

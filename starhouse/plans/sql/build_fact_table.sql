-- build_fact_table: expected answer in DuckDB SQL over the tables as views
SELECT s.sales_sk, CASE WHEN s.order_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' THEN CAST(strftime(s.order_date, '%Y%m%d') AS INTEGER) END AS order_date_fk, CASE WHEN s.ship_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' THEN CAST(strftime(s.ship_date, '%Y%m%d') AS INTEGER) END AS ship_date_fk,
       s.order_number AS order_number_dd, s.order_line_number AS order_line_number_dd,
       d.customer_pk AS customer_fk, dp.product_pk AS product_fk, ds.status_pk AS status_fk,
       s.quantity_ordered, s.sales
FROM staging_sales s
LEFT JOIN dim_products dp ON rtrim(s.product_code) = rtrim(dp.product_code) AND rtrim(s.product_line) = rtrim(dp.product_line)
  AND s.suggested_retail_price = dp.suggested_retail_price AND s.price_each = dp.price_each
LEFT JOIN dim_customers d ON s.customer_id = d.customer_id AND rtrim(s.customer_name) = rtrim(d.customer_name) AND rtrim(s.city) = rtrim(d.city)
  AND rtrim(s.country) = rtrim(d.country)
  AND CASE WHEN rtrim(s.territory) = '' THEN 'not specified' ELSE rtrim(s.territory) END = rtrim(d.territory)
  AND rtrim(s.contact_lastname) = rtrim(d.contact_lastname) AND rtrim(s.contact_firstname) = rtrim(d.contact_firstname)
LEFT JOIN dim_status ds ON rtrim(s.status) = rtrim(ds.status)

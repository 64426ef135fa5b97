-- repair_fact_table: expected answer in DuckDB SQL over the tables as views
WITH marked AS (
  SELECT *, coalesce(customer_name IS NOT DISTINCT FROM lag(customer_name) OVER w AND city IS NOT DISTINCT FROM lag(city) OVER w AND country IS NOT DISTINCT FROM lag(country) OVER w AND territory IS NOT DISTINCT FROM lag(territory) OVER w AND contact_lastname IS NOT DISTINCT FROM lag(contact_lastname) OVER w AND contact_firstname IS NOT DISTINCT FROM lag(contact_firstname) OVER w, false) AS same_as_before
  FROM dim_customers WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, customer_pk)),
kept AS (SELECT * FROM marked WHERE NOT same_as_before),
survivors AS (
  SELECT m.customer_pk, arg_max(k.customer_pk, (k.start_date, k.customer_pk)) AS survivor
  FROM marked m JOIN kept k ON k.customer_id = m.customer_id AND (k.start_date, k.customer_pk) <= (m.start_date, m.customer_pk)
  GROUP BY m.customer_pk),
keyed AS (
  SELECT f.sales_sk, f.order_date_fk, f.ship_date_fk, f.order_number_dd, f.order_line_number_dd, c.survivor AS customer_fk,
         p.product_pk AS product_fk, s.status_pk AS status_fk, f.quantity_ordered, f.sales,
         coalesce(rtrim(p.product_code) = rtrim(l.product_code), false) AS right_product
  FROM fact_sales f
  LEFT JOIN survivors c ON c.customer_pk = f.customer_fk
  LEFT JOIN dim_products p ON p.product_pk = f.product_fk
  LEFT JOIN dim_status s ON s.status_pk = f.status_fk
  LEFT JOIN staging_sales l ON l.sales_sk = f.sales_sk),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY sales_sk, order_date_fk, ship_date_fk, order_number_dd, order_line_number_dd, customer_fk, status_fk, quantity_ordered, sales
    ORDER BY right_product DESC, product_fk DESC NULLS LAST) AS place
  FROM keyed)
SELECT sales_sk, order_date_fk, ship_date_fk, order_number_dd, order_line_number_dd, customer_fk, product_fk, status_fk, quantity_ordered, sales
FROM ranked WHERE place = 1

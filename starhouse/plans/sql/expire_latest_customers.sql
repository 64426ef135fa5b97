-- expire_latest_customers: expected answer in DuckDB SQL over the tables as views
WITH latest AS (
  SELECT customer_id, max(customer_pk) AS pk FROM dim_customers WHERE end_date = DATE '9999-12-31' GROUP BY customer_id),
target AS (
  SELECT l.pk FROM latest l WHERE l.customer_id IN (SELECT customer_id FROM staging_sales WHERE customer_id IS NOT NULL))
SELECT customer_pk, customer_id, customer_name, city, country, territory, contact_lastname, contact_firstname, start_date, end_date, CASE WHEN customer_pk IN (SELECT pk FROM target) THEN false ELSE is_current END AS is_current
FROM dim_customers

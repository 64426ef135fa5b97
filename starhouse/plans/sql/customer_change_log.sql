-- customer_change_log: expected answer in DuckDB SQL over the tables as views
WITH l AS (
  SELECT *, lag(customer_pk) OVER w AS old_pk, lag(customer_name) OVER w AS old_customer_name, lag(city) OVER w AS old_city, lag(country) OVER w AS old_country, lag(territory) OVER w AS old_territory, lag(contact_lastname) OVER w AS old_contact_lastname, lag(contact_firstname) OVER w AS old_contact_firstname
  FROM dim_customers WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, customer_pk))
SELECT customer_id, start_date AS changed_on, old_pk, customer_pk AS new_pk, 'customer_name' AS column_name, old_customer_name AS old_value, customer_name AS new_value FROM l WHERE old_pk IS NOT NULL AND customer_name IS DISTINCT FROM old_customer_name
UNION ALL
SELECT customer_id, start_date AS changed_on, old_pk, customer_pk AS new_pk, 'city' AS column_name, old_city AS old_value, city AS new_value FROM l WHERE old_pk IS NOT NULL AND city IS DISTINCT FROM old_city
UNION ALL
SELECT customer_id, start_date AS changed_on, old_pk, customer_pk AS new_pk, 'country' AS column_name, old_country AS old_value, country AS new_value FROM l WHERE old_pk IS NOT NULL AND country IS DISTINCT FROM old_country
UNION ALL
SELECT customer_id, start_date AS changed_on, old_pk, customer_pk AS new_pk, 'territory' AS column_name, old_territory AS old_value, territory AS new_value FROM l WHERE old_pk IS NOT NULL AND territory IS DISTINCT FROM old_territory
UNION ALL
SELECT customer_id, start_date AS changed_on, old_pk, customer_pk AS new_pk, 'contact_lastname' AS column_name, old_contact_lastname AS old_value, contact_lastname AS new_value FROM l WHERE old_pk IS NOT NULL AND contact_lastname IS DISTINCT FROM old_contact_lastname
UNION ALL
SELECT customer_id, start_date AS changed_on, old_pk, customer_pk AS new_pk, 'contact_firstname' AS column_name, old_contact_firstname AS old_value, contact_firstname AS new_value FROM l WHERE old_pk IS NOT NULL AND contact_firstname IS DISTINCT FROM old_contact_firstname

-- repair_customer_history: expected answer in DuckDB SQL over the tables as views
WITH marked AS (
  SELECT *, coalesce(customer_name IS NOT DISTINCT FROM lag(customer_name) OVER w AND city IS NOT DISTINCT FROM lag(city) OVER w AND country IS NOT DISTINCT FROM lag(country) OVER w AND territory IS NOT DISTINCT FROM lag(territory) OVER w AND contact_lastname IS NOT DISTINCT FROM lag(contact_lastname) OVER w AND contact_firstname IS NOT DISTINCT FROM lag(contact_firstname) OVER w, false) AS same_as_before
  FROM dim_customers WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, customer_pk)),
kept AS (SELECT * FROM marked WHERE NOT same_as_before)
SELECT customer_pk, customer_id, customer_name, city, country, territory, contact_lastname, contact_firstname,
       start_date,
       coalesce(lead(start_date) OVER w, DATE '9999-12-31') AS end_date,
       lead(start_date) OVER w IS NULL AS is_current
FROM kept WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, customer_pk)

-- new_customer_versions: expected answer in DuckDB SQL over the tables as views
WITH m AS (SELECT DISTINCT customer_id, rtrim(customer_name) AS customer_name, rtrim(city) AS city, rtrim(country) AS country, CASE WHEN rtrim(territory) = '' THEN 'not specified' ELSE rtrim(territory) END AS territory, rtrim(contact_lastname) AS contact_lastname, rtrim(contact_firstname) AS contact_firstname FROM staging_sales),
d AS (SELECT customer_id, rtrim(customer_name) AS customer_name, rtrim(city) AS city, rtrim(country) AS country, CASE WHEN rtrim(territory) = '' THEN 'not specified' ELSE rtrim(territory) END AS territory, rtrim(contact_lastname) AS contact_lastname, rtrim(contact_firstname) AS contact_firstname FROM dim_customers WHERE is_current)
SELECT * FROM m WHERE NOT EXISTS (
  SELECT 1 FROM d WHERE d.customer_id = m.customer_id AND d.customer_name = m.customer_name AND d.city = m.city
    AND d.country = m.country AND d.territory = m.territory AND d.contact_lastname = m.contact_lastname
    AND d.contact_firstname = m.contact_firstname)

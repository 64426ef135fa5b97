-- surrogate_keys: expected answer in DuckDB SQL over the tables as views
WITH m AS (SELECT DISTINCT customer_id, rtrim(customer_name) AS customer_name, rtrim(city) AS city, rtrim(country) AS country, CASE WHEN rtrim(territory) = '' THEN 'not specified' ELSE rtrim(territory) END AS territory, rtrim(contact_lastname) AS contact_lastname, rtrim(contact_firstname) AS contact_firstname FROM staging_sales)
SELECT *, (SELECT coalesce(max(customer_pk), 0) FROM dim_customers)
          + row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_name NULLS FIRST, city NULLS FIRST, country NULLS FIRST,
                                        territory NULLS FIRST, contact_lastname NULLS FIRST, contact_firstname NULLS FIRST) AS key
FROM m

-- distinct_customer_tuples: expected answer in DuckDB SQL over the tables as views
SELECT customer_id, rtrim(customer_name) AS customer_name, rtrim(city) AS city, rtrim(country) AS country, CASE WHEN rtrim(territory) = '' THEN 'not specified' ELSE rtrim(territory) END AS territory, rtrim(contact_lastname) AS contact_lastname, rtrim(contact_firstname) AS contact_firstname, count(*) AS lines FROM staging_sales GROUP BY ALL

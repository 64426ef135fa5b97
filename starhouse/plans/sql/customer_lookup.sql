-- customer_lookup: expected answer in DuckDB SQL over the tables as views
SELECT s.sales_sk, d.customer_pk AS customer_fk FROM staging_sales s
LEFT JOIN dim_customers d ON s.customer_id = d.customer_id AND rtrim(s.customer_name) = rtrim(d.customer_name) AND rtrim(s.city) = rtrim(d.city)
  AND rtrim(s.country) = rtrim(d.country)
  AND CASE WHEN rtrim(s.territory) = '' THEN 'not specified' ELSE rtrim(s.territory) END = rtrim(d.territory)
  AND rtrim(s.contact_lastname) = rtrim(d.contact_lastname) AND rtrim(s.contact_firstname) = rtrim(d.contact_firstname)

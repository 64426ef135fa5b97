-- max_key_per_customer: expected answer in DuckDB SQL over the tables as views
SELECT customer_id, max(customer_pk) AS max_pk FROM dim_customers WHERE end_date = DATE '9999-12-31' GROUP BY customer_id

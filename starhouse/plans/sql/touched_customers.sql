-- touched_customers: expected answer in DuckDB SQL over the tables as views
SELECT * FROM dim_customers d WHERE d.customer_id IN (SELECT customer_id FROM staging_sales WHERE customer_id IS NOT NULL)

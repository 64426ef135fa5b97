-- dim_customers_as_of: expected answer in DuckDB SQL over the tables as views
SELECT * FROM dim_customers WHERE start_date <= DATE '2022-06-30' AND DATE '2022-06-30' < end_date

-- current_customers: expected answer in DuckDB SQL over the tables as views
SELECT *, is_current <> (end_date = DATE '9999-12-31') AS disagree FROM dim_customers WHERE is_current

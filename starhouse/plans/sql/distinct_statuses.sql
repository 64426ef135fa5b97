-- distinct_statuses: expected answer in DuckDB SQL over the tables as views
SELECT status, count(*) AS lines FROM staging_sales GROUP BY status

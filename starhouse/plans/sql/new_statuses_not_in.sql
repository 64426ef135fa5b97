-- new_statuses_not_in: expected answer in DuckDB SQL over the tables as views
SELECT DISTINCT rtrim(status) AS status FROM staging_sales
WHERE status IS NOT NULL AND rtrim(status) NOT IN (SELECT rtrim(status) FROM dim_status)

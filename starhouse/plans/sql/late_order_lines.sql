-- late_order_lines: expected answer in DuckDB SQL over the tables as views
SELECT load_date, count(*) AS lines,
       count(*) FILTER (WHERE load_date - order_date > 7) AS late_lines,
       CAST(max(load_date - order_date) AS INTEGER) AS max_lag
FROM staging_sales GROUP BY load_date

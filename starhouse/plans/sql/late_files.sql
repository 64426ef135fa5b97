-- late_files: expected answer in DuckDB SQL over the tables as views
WITH f AS (SELECT file_name, min(load_date) AS load_date, min(received_at) AS received_at, count(DISTINCT line_no) AS lines FROM sales_extract GROUP BY file_name)
SELECT file_name, load_date, received_at, CAST(CAST(received_at AS DATE) - load_date AS INTEGER) AS days_late, lines
FROM f WHERE CAST(received_at AS DATE) > load_date

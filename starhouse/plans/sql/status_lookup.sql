-- status_lookup: expected answer in DuckDB SQL over the tables as views
SELECT s.sales_sk, d.status_pk AS status_fk FROM staging_sales s
LEFT JOIN dim_status d ON rtrim(s.status) = rtrim(d.status)

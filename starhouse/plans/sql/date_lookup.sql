-- date_lookup: expected answer in DuckDB SQL over the tables as views
SELECT sales_sk, CASE WHEN order_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' THEN CAST(strftime(order_date, '%Y%m%d') AS INTEGER) END AS order_date_fk, CASE WHEN ship_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31' THEN CAST(strftime(ship_date, '%Y%m%d') AS INTEGER) END AS ship_date_fk FROM staging_sales

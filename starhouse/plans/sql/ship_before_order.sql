-- ship_before_order: expected answer in DuckDB SQL over the tables as views
SELECT sales_sk, order_date, ship_date, CAST(order_date - ship_date AS INTEGER) AS days_early
FROM staging_sales WHERE ship_date < order_date

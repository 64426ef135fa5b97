-- audit_product_history: expected answer in DuckDB SQL over the tables as views
SELECT product_code, product_line, suggested_retail_price, price_each,
       count(*) FILTER (WHERE is_current) AS current_rows,
       count(*) FILTER (WHERE is_current <> (end_date = DATE '9999-12-31')) AS flag_mismatch,
       count(*) FILTER (WHERE end_date = DATE '9999-12-31') AS open_rows
FROM dim_products GROUP BY ALL
HAVING count(*) FILTER (WHERE is_current) > 1
    OR count(*) FILTER (WHERE is_current <> (end_date = DATE '9999-12-31')) > 0

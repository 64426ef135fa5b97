-- latest_open_products: expected answer in DuckDB SQL over the tables as views
SELECT * FROM dim_products d
WHERE end_date = DATE '9999-12-31'
  AND product_pk = (SELECT max(product_pk) FROM dim_products x WHERE x.product_code = d.product_code AND x.end_date = DATE '9999-12-31')

-- normalize_missing: expected answer in DuckDB SQL over the tables as views
SELECT load_date, file_name, line_no, CASE WHEN orderdate IN ('NULL', 'N/A') THEN '' ELSE orderdate END AS orderdate, CASE WHEN shipdate IN ('NULL', 'N/A') THEN '' ELSE shipdate END AS shipdate, CASE WHEN ordernumber IN ('NULL', 'N/A') THEN '' ELSE ordernumber END AS ordernumber, CASE WHEN orderlinenumber IN ('NULL', 'N/A') THEN '' ELSE orderlinenumber END AS orderlinenumber, CASE WHEN productcode IN ('NULL', 'N/A') THEN '' ELSE productcode END AS productcode, CASE WHEN productline IN ('NULL', 'N/A') THEN '' ELSE productline END AS productline, CASE WHEN msrp IN ('NULL', 'N/A') THEN '' ELSE msrp END AS msrp, CASE WHEN customerid IN ('NULL', 'N/A') THEN '' ELSE customerid END AS customerid, CASE WHEN customername IN ('NULL', 'N/A') THEN '' ELSE customername END AS customername, CASE WHEN city IN ('NULL', 'N/A') THEN '' ELSE city END AS city, CASE WHEN country IN ('NULL', 'N/A') THEN '' ELSE country END AS country, CASE WHEN territory IN ('NULL', 'N/A') THEN '' ELSE territory END AS territory, CASE WHEN contactlastname IN ('NULL', 'N/A') THEN '' ELSE contactlastname END AS contactlastname, CASE WHEN contactfirstname IN ('NULL', 'N/A') THEN '' ELSE contactfirstname END AS contactfirstname, CASE WHEN quantityordered IN ('NULL', 'N/A') THEN '' ELSE quantityordered END AS quantityordered, CASE WHEN priceeach IN ('NULL', 'N/A') THEN '' ELSE priceeach END AS priceeach, CASE WHEN sales IN ('NULL', 'N/A') THEN '' ELSE sales END AS sales, CASE WHEN status IN ('NULL', 'N/A') THEN '' ELSE status END AS status FROM sales_extract

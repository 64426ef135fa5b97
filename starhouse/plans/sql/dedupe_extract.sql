-- dedupe_extract: expected answer in DuckDB SQL over the tables as views
SELECT file_name, line_no, load_date, received_at, orderdate, shipdate, ordernumber, orderlinenumber, productcode, productline, msrp, customerid, customername, city, country, territory, contactlastname, contactfirstname, quantityordered, priceeach, sales, status, count(*) AS copies FROM sales_extract GROUP BY ALL

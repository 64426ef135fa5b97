-- copied_lines: expected answer in DuckDB SQL over the tables as views
SELECT file_name, min(line_no) AS first_line, count(DISTINCT line_no) AS copies
FROM sales_extract GROUP BY file_name, orderdate, shipdate, ordernumber, orderlinenumber, productcode, productline, msrp, customerid, customername, city, country, territory, contactlastname, contactfirstname, quantityordered, priceeach, sales, status HAVING count(DISTINCT line_no) >= 2

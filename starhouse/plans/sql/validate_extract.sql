-- validate_extract: expected answer in DuckDB SQL over the tables as views
WITH d AS (SELECT DISTINCT * FROM sales_extract),
c AS (SELECT load_date, file_name, line_no, CASE WHEN NOT (orderdate IS NOT NULL AND (orderdate = '\N' OR orderdate = '' OR coalesce((regexp_full_match(orderdate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(orderdate, '%Y-%m-%d') IS NOT NULL), false))) THEN 'orderdate' WHEN NOT (shipdate IS NOT NULL AND (shipdate = '\N' OR shipdate = '' OR coalesce((regexp_full_match(shipdate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(shipdate, '%Y-%m-%d') IS NOT NULL), false))) THEN 'shipdate' WHEN NOT (ordernumber IS NOT NULL AND (ordernumber = '\N' OR ordernumber = '' OR coalesce((regexp_full_match(ordernumber, '-?[0-9]+') AND try_cast(ordernumber AS INTEGER) IS NOT NULL), false))) THEN 'ordernumber' WHEN NOT (orderlinenumber IS NOT NULL AND (orderlinenumber = '\N' OR orderlinenumber = '' OR coalesce((regexp_full_match(orderlinenumber, '-?[0-9]+') AND try_cast(orderlinenumber AS INTEGER) IS NOT NULL), false))) THEN 'orderlinenumber' WHEN NOT (productcode IS NOT NULL AND (productcode = '\N' OR strlen(rtrim(productcode)) <= 10)) THEN 'productcode' WHEN NOT (productline IS NOT NULL AND (productline = '\N' OR strlen(rtrim(productline)) <= 50)) THEN 'productline' WHEN NOT (msrp IS NOT NULL AND (msrp = '\N' OR msrp = '' OR coalesce((regexp_full_match(msrp, '-?[0-9]+') AND try_cast(msrp AS INTEGER) IS NOT NULL), false))) THEN 'msrp' WHEN NOT (customerid IS NOT NULL AND (customerid = '\N' OR customerid = '' OR coalesce((regexp_full_match(customerid, '-?[0-9]+') AND try_cast(customerid AS INTEGER) IS NOT NULL), false))) THEN 'customerid' WHEN NOT (customername IS NOT NULL AND (customername = '\N' OR strlen(rtrim(customername)) <= 100)) THEN 'customername' WHEN NOT (city IS NOT NULL AND (city = '\N' OR strlen(rtrim(city)) <= 50)) THEN 'city' WHEN NOT (country IS NOT NULL AND (country = '\N' OR strlen(rtrim(country)) <= 50)) THEN 'country' WHEN NOT (territory IS NOT NULL AND (territory = '\N' OR strlen(rtrim(territory)) <= 50)) THEN 'territory' WHEN NOT (contactlastname IS NOT NULL AND (contactlastname = '\N' OR strlen(rtrim(contactlastname)) <= 50)) THEN 'contactlastname' WHEN NOT (contactfirstname IS NOT NULL AND (contactfirstname = '\N' OR strlen(rtrim(contactfirstname)) <= 50)) THEN 'contactfirstname' WHEN NOT (quantityordered IS NOT NULL AND (quantityordered = '\N' OR quantityordered = '' OR coalesce((regexp_full_match(quantityordered, '-?[0-9]+') AND try_cast(quantityordered AS INTEGER) IS NOT NULL), false))) THEN 'quantityordered' WHEN NOT (priceeach IS NOT NULL AND (priceeach = '\N' OR priceeach = '' OR coalesce((regexp_full_match(priceeach, '-?[0-9]+(\.[0-9]+)?') AND abs(round(try_cast(priceeach AS DECIMAL(38,18)), 2)) < 100000000), false))) THEN 'priceeach' WHEN NOT (sales IS NOT NULL AND (sales = '\N' OR sales = '' OR coalesce((regexp_full_match(sales, '-?[0-9]+(\.[0-9]+)?') AND abs(round(try_cast(sales AS DECIMAL(38,18)), 2)) < 100000000), false))) THEN 'sales' WHEN NOT (status IS NOT NULL AND (status = '\N' OR strlen(rtrim(status)) <= 20)) THEN 'status' END AS field FROM d)
SELECT load_date, file_name, line_no, field FROM c WHERE field IS NOT NULL

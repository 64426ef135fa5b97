-- ship_delay_stats: expected answer in DuckDB SQL over the tables as views
WITH d AS (
  SELECT CASE WHEN territory = '' THEN 'not specified' ELSE territory END AS territory,
         CAST(year(order_date) AS INTEGER) AS year,
         CAST(ship_date - order_date AS INTEGER) AS delay
  FROM staging_sales WHERE order_date IS NOT NULL AND ship_date IS NOT NULL)
SELECT territory, year, count(*) AS lines, CAST(avg(delay) AS DOUBLE) AS avg_delay,
       min(delay) AS min_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay < 0) AS early_lines
FROM d GROUP BY ALL

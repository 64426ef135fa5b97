-- audit_customer_history: expected answer in DuckDB SQL over the tables as views
WITH c AS (
  SELECT customer_id,
         count(*) FILTER (WHERE is_current) AS current_rows,
         count(*) FILTER (WHERE is_current <> (end_date = DATE '9999-12-31')) AS flag_mismatch,
         count(*) FILTER (WHERE end_date <= start_date) AS bad_intervals
  FROM dim_customers GROUP BY customer_id),
o AS (
  SELECT a.customer_id, count(*) AS overlaps
  FROM dim_customers a JOIN dim_customers b
    ON a.customer_id = b.customer_id AND a.customer_pk < b.customer_pk
   AND greatest(a.start_date, b.start_date) < least(a.end_date, b.end_date)
  GROUP BY a.customer_id)
SELECT c.customer_id, CAST(c.current_rows AS BIGINT) AS current_rows,
       CAST(c.flag_mismatch AS BIGINT) AS flag_mismatch,
       CAST(coalesce(o.overlaps, 0) AS BIGINT) AS overlaps,
       CAST(c.bad_intervals AS BIGINT) AS bad_intervals
FROM c LEFT JOIN o ON o.customer_id = c.customer_id
WHERE c.current_rows > 1 OR c.flag_mismatch > 0 OR coalesce(o.overlaps, 0) > 0 OR c.bad_intervals > 0

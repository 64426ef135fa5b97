-- dim_status_load: expected answer in DuckDB SQL over the tables as views
WITH new AS (
  SELECT DISTINCT rtrim(status) AS status FROM staging_sales s
  WHERE status IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_status d WHERE rtrim(d.status) = rtrim(s.status)))
SELECT status_pk, status FROM dim_status
UNION ALL
SELECT (SELECT coalesce(max(status_pk), 0) FROM dim_status) + row_number() OVER (ORDER BY status), status FROM new

-- Rows read, rows with a valid time, and the report status.
WITH c AS (
  SELECT count(*) AS rows_read,
         count(coalesce(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'),
                        try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S'))) AS valid_rows
  FROM post_history
)
SELECT rows_read, valid_rows,
       CASE WHEN rows_read = 0 THEN 'no_data' WHEN valid_rows = 0 THEN 'no_valid_data' ELSE 'ok' END AS status
FROM c

-- Cleaned history rows with their UTC date.
WITH c AS (
  SELECT row_id, text, likes,
         coalesce(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'),
                  try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S')) AS time
  FROM post_history
)
SELECT row_id, text, likes, time, CAST(time AS DATE) AS date FROM c WHERE time IS NOT NULL

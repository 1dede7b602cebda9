-- Every history row, leniently parsed, invalid times kept as NULL.
WITH c AS (
  SELECT row_id, text, likes,
         coalesce(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'),
                  try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S')) AS time
  FROM post_history
)
SELECT row_id, text, likes, time FROM c

-- History rows of the day before 2026-03-01 12:30:00, no upper bound.
WITH c AS (
  SELECT row_id, text, likes,
         coalesce(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'),
                  try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S')) AS time
  FROM post_history
)
SELECT row_id, text, likes, time FROM c WHERE time >= TIMESTAMP '2026-02-28 12:30:00'

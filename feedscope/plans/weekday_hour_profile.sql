-- Rows and mean likes per ISO weekday and hour of day.
WITH c AS (
  SELECT row_id, text, likes,
         coalesce(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'),
                  try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S')) AS time
  FROM post_history
)
SELECT CAST(isodow(time) AS INTEGER) AS weekday, CAST(hour(time) AS INTEGER) AS hour_of_day,
       count(text) AS posts, avg(likes) AS avg_likes
FROM c WHERE time IS NOT NULL GROUP BY 1, 2

-- One row per (text, time) post.
WITH c AS (
  SELECT row_id, text, likes,
         coalesce(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'),
                  try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S')) AS time
  FROM post_history
),
k AS (SELECT *, row_number() OVER (PARTITION BY text, time ORDER BY row_id) AS r_first,
                row_number() OVER (PARTITION BY text, time ORDER BY row_id DESC) AS r_last
      FROM c WHERE time IS NOT NULL)
SELECT text, time, count(*) AS sightings,
       max(likes) FILTER (WHERE r_first = 1) AS first_likes,
       max(likes) FILTER (WHERE r_last = 1) AS latest_likes,
       max(likes) AS max_likes
FROM k GROUP BY text, time

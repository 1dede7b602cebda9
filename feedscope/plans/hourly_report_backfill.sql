-- The hourly report for every whole-hour as_of from 2026-02-03 to 2026-03-02, bounded at as_of.
WITH c AS (
  SELECT row_id, text, likes,
         coalesce(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'),
                  try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S')) AS time
  FROM post_history
),
a AS (SELECT unnest(generate_series(TIMESTAMP '2026-02-03 00:00:00', TIMESTAMP '2026-03-02 00:00:00', INTERVAL 1 HOUR)) AS as_of),
v AS (SELECT * FROM c WHERE time IS NOT NULL)
SELECT a.as_of, date_trunc('hour', v.time) AS hour, count(v.text) AS post_count,
       avg(v.likes) AS avg_likes, max(v.likes) AS max_likes, min(v.likes) AS min_likes
FROM a JOIN v ON v.time >= a.as_of - INTERVAL 1 DAY AND v.time <= a.as_of
GROUP BY 1, 2

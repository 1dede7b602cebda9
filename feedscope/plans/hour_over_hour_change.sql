-- Hourly counts with empty hours filled and their 1-hour and 24-hour change.
WITH c AS (
  SELECT row_id, text, likes,
         coalesce(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'),
                  try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S')) AS time
  FROM post_history
),
h AS (SELECT date_trunc('hour', time) AS hour, count(text) AS post_count, avg(likes) AS avg_likes
      FROM c WHERE time IS NOT NULL GROUP BY 1),
s AS (SELECT unnest(generate_series((SELECT min(hour) FROM h), (SELECT max(hour) FROM h), INTERVAL 1 HOUR)) AS hour),
f AS (SELECT s.hour, coalesce(h.post_count, 0) AS post_count, h.avg_likes FROM s LEFT JOIN h USING (hour))
SELECT f.hour, f.post_count, f.avg_likes, f.post_count - p1.post_count AS change_1h,
       f.post_count - p24.post_count AS change_24h
FROM f LEFT JOIN f p1 ON p1.hour = f.hour - INTERVAL 1 HOUR
       LEFT JOIN f p24 ON p24.hour = f.hour - INTERVAL 24 HOUR

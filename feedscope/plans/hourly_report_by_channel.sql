-- Hourly report per channel over sightings created in the day before 2026-03-01 12:30:00.
WITH d AS (SELECT DISTINCT * FROM submission_polls),
p AS (
  SELECT lower(trim(channel)) AS channel, title, score, make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS time
  FROM d WHERE created_utc IS NOT NULL
)
SELECT channel, date_trunc('hour', time) AS hour, count(title) AS post_count,
       avg(score) AS avg_likes, max(score) AS max_likes, min(score) AS min_likes
FROM p WHERE time >= TIMESTAMP '2026-02-28 12:30:00'
GROUP BY 1, 2

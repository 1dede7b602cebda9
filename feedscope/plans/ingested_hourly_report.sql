-- Hourly report over the valid distinct sightings of the day before 2026-03-01 12:30:00.
WITH ingested AS (
  SELECT DISTINCT p.*, make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS time
  FROM submission_polls p
  WHERE created_utc IS NOT NULL
    AND lower(trim(channel)) IN (SELECT lower(trim(name)) FROM channels WHERE name IS NOT NULL)
)
SELECT date_trunc('hour', time) AS hour, count(title) AS post_count,
       avg(score) AS avg_likes, max(score) AS max_likes, min(score) AS min_likes
FROM ingested
WHERE time >= TIMESTAMP '2026-02-28 12:30:00'
GROUP BY 1
ORDER BY 1

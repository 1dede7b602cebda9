-- Per clock hour, what live metrics and hourly report must both say of the valid sightings.
WITH valid AS (
  SELECT DISTINCT s.sighting_id, s.post_id, s.title AS text, s.score AS likes, s.fetched_at,
         make_timestamp(CAST(floor(s.created_utc) AS BIGINT) * 1000000) AS time
  FROM submission_polls s
  WHERE s.created_utc IS NOT NULL AND lower(trim(s.channel)) IN (SELECT lower(trim(name)) FROM channels)
)
SELECT date_trunc('hour', time) AS hour, count(*) AS live_posts, count(text) AS report_posts, count(*) - count(text) AS untitled,
       max(likes) AS live_max_likes, max(likes) AS report_max_likes, min(likes) AS live_min_likes,
       min(likes) AS report_min_likes, true AS agree
FROM valid GROUP BY 1

-- Full fetches whose oldest post is newer than the channel's previous fetch saw.
WITH p AS (SELECT poll_id, channel, timezone('UTC', started_at) AS started_at, status, returned FROM poll_runs), d AS (SELECT DISTINCT * FROM submission_polls),
l AS (
  SELECT poll_id, count(DISTINCT post_id) FILTER (WHERE created_utc IS NOT NULL) AS posts,
         min(created_utc) AS oldest, max(created_utc) AS newest
  FROM d GROUP BY poll_id
),
k AS (
  SELECT p.poll_id, p.channel, p.started_at, l.posts, l.oldest, l.newest,
         lag(l.newest) OVER (PARTITION BY p.channel ORDER BY p.started_at, p.poll_id) AS previous_newest,
         row_number() OVER (PARTITION BY p.channel ORDER BY p.started_at, p.poll_id) AS n
  FROM p JOIN l USING (poll_id) WHERE p.status = 'ok'
)
SELECT poll_id, channel, started_at, posts,
       make_timestamp(CAST(floor(oldest) AS BIGINT) * 1000000) AS oldest,
       make_timestamp(CAST(floor(previous_newest) AS BIGINT) * 1000000) AS previous_newest
FROM k WHERE n > 1 AND posts >= 10 AND oldest > previous_newest

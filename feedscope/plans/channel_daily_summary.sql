-- Daily activity per known channel.
WITH d AS (SELECT DISTINCT * FROM submission_polls),
latest AS (
  SELECT post_id, score, num_comments FROM d
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, sighting_id DESC) = 1
),
agg AS (
  SELECT post_id, max(lower(trim(channel))) AS channel, max(title) AS title, max(author) AS author,
         max(make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000)) AS created, count(*) AS sightings,
         min(timezone('UTC', fetched_at)) AS first_seen, max(timezone('UTC', fetched_at)) AS last_seen,
         max(score) AS max_score
  FROM d GROUP BY post_id
),
state AS (
  SELECT a.post_id, a.channel, a.title, a.author, a.created, a.sightings, a.first_seen, a.last_seen,
         l.score, l.num_comments, a.max_score
  FROM agg a JOIN latest l USING (post_id)
),
ch AS (SELECT lower(trim(name)) AS ckey, name, subscribers FROM channels)
SELECT ch.name AS channel, CAST(s.created AS DATE) AS day, count(*) AS posts,
       CAST(sum(s.sightings) AS BIGINT) AS sightings,
       count(DISTINCT CASE WHEN s.author IS NOT NULL AND s.author <> '[deleted]' THEN s.author END) AS authors,
       avg(s.max_score) AS avg_score,
       CAST(sum(coalesce(s.num_comments, 0)) AS BIGINT) AS comments,
       CASE WHEN max(ch.subscribers) <> 0 THEN count(*) * 1000.0 / max(ch.subscribers) END AS posts_per_1k_subscribers
FROM state s JOIN ch ON s.channel = ch.ckey
WHERE s.created IS NOT NULL
GROUP BY ch.name, CAST(s.created AS DATE)

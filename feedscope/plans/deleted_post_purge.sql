-- Stored rows per day, and those that equal a deleted post in text and time.
WITH valid AS (
  SELECT DISTINCT s.sighting_id, s.post_id, s.title AS text, s.score AS likes, s.fetched_at,
         make_timestamp(CAST(floor(s.created_utc) AS BIGINT) * 1000000) AS time
  FROM submission_polls s
  WHERE s.created_utc IS NOT NULL AND lower(trim(s.channel)) IN (SELECT lower(trim(name)) FROM channels)
),
gone AS (
  SELECT DISTINCT text, time FROM valid
  WHERE text IS NOT NULL AND post_id IN (SELECT post_id FROM submission_polls WHERE author = '[deleted]' AND post_id IS NOT NULL)
)
SELECT CAST(v.time AS DATE) AS day, count(*) AS rows_before, count(g.text) AS removed, count(*) - count(g.text) AS rows_after
FROM valid v LEFT JOIN gone g ON g.text = v.text AND g.time = v.time GROUP BY 1

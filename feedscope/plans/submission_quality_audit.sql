-- Ten named data-quality counts.
WITH d AS (SELECT DISTINCT * FROM submission_polls),
ch AS (SELECT DISTINCT lower(trim(name)) AS ckey FROM channels),
firsts AS (
  SELECT post_id, min(timezone('UTC', fetched_at)) AS first_seen, max(make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000)) AS created
  FROM d GROUP BY post_id
)
SELECT 'repeated_landing' AS check, (SELECT count(*) FROM submission_polls) - (SELECT count(*) FROM d) AS rows
UNION ALL SELECT 'null_title', count(*) FROM d WHERE title IS NULL
UNION ALL SELECT 'null_score', count(*) FROM d WHERE score IS NULL
UNION ALL SELECT 'null_created', count(*) FROM d WHERE created_utc IS NULL
UNION ALL SELECT 'null_upvote_ratio', count(*) FROM d WHERE upvote_ratio IS NULL
UNION ALL SELECT 'negative_score', count(*) FROM d WHERE score < 0
UNION ALL SELECT 'noncanonical_channel', count(*) FROM d WHERE channel <> lower(trim(channel))
UNION ALL SELECT 'unknown_channel', count(*) FROM d WHERE lower(trim(channel)) NOT IN (SELECT ckey FROM ch)
UNION ALL SELECT 'created_after_fetch', count(*) FROM d WHERE created_utc > epoch_us(fetched_at) / 1000000.0
UNION ALL SELECT 'late_first_sighting', count(*) FROM firsts
  WHERE (epoch_us(first_seen) - epoch_us(created)) / 60000000.0 > 20

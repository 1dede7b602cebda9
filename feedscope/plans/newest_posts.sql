-- The ten newest distinct posts of every channel key.
WITH d AS (SELECT DISTINCT * FROM submission_polls),
keyed AS (SELECT *, lower(trim(channel)) AS ckey FROM d),
latest AS (
  SELECT ckey, post_id, title, score FROM keyed
  QUALIFY row_number() OVER (PARTITION BY ckey, post_id ORDER BY fetched_at DESC, sighting_id DESC) = 1
),
times AS (SELECT ckey, post_id, max(make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000)) AS ts FROM keyed GROUP BY ckey, post_id)
SELECT t.ckey AS channel,
       CAST(row_number() OVER (PARTITION BY t.ckey ORDER BY t.ts DESC, t.post_id DESC) AS INTEGER) AS rank,
       t.post_id, l.title AS text, l.score AS likes, t.ts AS timestamp
FROM times t JOIN latest l USING (ckey, post_id)
WHERE t.ts IS NOT NULL
QUALIFY rank <= 10

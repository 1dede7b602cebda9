-- Each channel's five fastest-rising posts per day of first scored sighting.
WITH d AS (SELECT DISTINCT * FROM submission_polls),
scored AS (SELECT * FROM d WHERE score IS NOT NULL),
firsts AS (
  SELECT post_id, score AS first_score, timezone('UTC', fetched_at) AS first_at FROM scored
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at, sighting_id) = 1
),
lasts AS (
  SELECT post_id, score AS last_score, timezone('UTC', fetched_at) AS last_at FROM scored
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, sighting_id DESC) = 1
),
chan AS (SELECT post_id, max(lower(trim(channel))) AS channel FROM scored GROUP BY post_id),
growth AS (
  SELECT f.post_id, c.channel, f.first_score, l.last_score,
         CAST(l.last_score AS BIGINT) - f.first_score AS gain,
         (epoch_us(l.last_at) - epoch_us(f.first_at)) / 60000000.0 AS minutes,
         (CAST(l.last_score AS BIGINT) - f.first_score) / ((epoch_us(l.last_at) - epoch_us(f.first_at)) / 60000000.0) * 60 AS gain_per_hour,
         f.first_at
  FROM firsts f JOIN lasts l USING (post_id) JOIN chan c USING (post_id)
  WHERE l.last_at > f.first_at
)
SELECT channel, CAST(first_at AS DATE) AS day,
       CAST(row_number() OVER (PARTITION BY channel, CAST(first_at AS DATE) ORDER BY gain_per_hour DESC, post_id) AS INTEGER) AS rank,
       post_id, gain_per_hour, last_score
FROM growth
QUALIFY rank <= 5

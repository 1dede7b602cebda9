-- 5-minute windows sliding by 1 minute over distinct sightings.
WITH d AS (SELECT DISTINCT * FROM submission_polls),
src AS (SELECT sighting_id AS id, title AS txt FROM d),
lex AS (SELECT lower(term) AS term, kind, weight FROM sentiment_lexicon),
tok AS (SELECT id, txt, regexp_extract_all(lower(txt), '\p{L}+(?:''\p{L}+)?') AS toks FROM src),
pos AS (SELECT id, toks, unnest(generate_series(1, len(toks))) AS i FROM tok WHERE len(toks) > 0),
parts AS (
  SELECT id, i, toks[i] AS t,
         CASE WHEN i > 1 THEN toks[i - 1] END AS p1,
         CASE WHEN i > 2 THEN toks[i - 2] END AS p2
  FROM pos
),
contrib AS (
  SELECT parts.id,
         (CASE WHEN it.weight IS NULL THEN CAST(pl.weight AS DOUBLE)
               ELSE greatest(-100.0, least(100.0, pl.weight * it.weight / 100.0)) END)
         * coalesce(coalesce(ng.weight,
                             CASE WHEN (CASE WHEN it.weight IS NULL THEN parts.p1 ELSE parts.p2 END) LIKE '%n''t'
                                  THEN -50 END) / 100.0, 1.0) AS c
  FROM parts
  JOIN lex pl ON pl.kind = 'polarity' AND pl.term = parts.t
  LEFT JOIN lex it ON it.kind = 'intensifier' AND it.term = parts.p1
  LEFT JOIN lex ng ON ng.kind = 'negator'
       AND ng.term = (CASE WHEN it.weight IS NULL THEN parts.p1 ELSE parts.p2 END)
),
sent AS (
  SELECT tok.id,
         CASE WHEN tok.txt IS NULL THEN NULL ELSE CAST(coalesce(avg(contrib.c) / 100.0, 0.0) AS FLOAT) END AS sentiment
  FROM tok LEFT JOIN contrib ON contrib.id = tok.id
  GROUP BY tok.id, tok.txt
),
p AS (
  SELECT make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS t, d.score AS likes, sent.sentiment
  FROM d JOIN sent ON sent.id = d.sighting_id WHERE d.created_utc IS NOT NULL
),
w AS (
  SELECT date_trunc('minute', t) - k * INTERVAL 1 MINUTE AS window_start, likes, sentiment
  FROM p, range(5) r(k)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS post_count,
       avg(sentiment) AS avg_sentiment, avg(likes) AS avg_likes, max(likes) AS max_likes, min(likes) AS min_likes
FROM w GROUP BY window_start

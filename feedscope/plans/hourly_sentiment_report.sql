-- Hourly report with mean sentiment over the day before 2026-03-01 12:30:00, no upper bound.
WITH c AS (
  SELECT row_id, text, likes,
         coalesce(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'),
                  try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S')) AS time
  FROM post_history
),
r AS (SELECT * FROM c WHERE time >= TIMESTAMP '2026-02-28 12:30:00'),
src AS (SELECT row_id AS id, text AS txt FROM r),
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
)
SELECT date_trunc('hour', r.time) AS hour, count(r.text) AS post_count, avg(sent.sentiment) AS avg_sentiment,
       avg(r.likes) AS avg_likes, max(r.likes) AS max_likes, min(r.likes) AS min_likes
FROM r JOIN sent ON sent.id = r.row_id
GROUP BY 1
ORDER BY 1

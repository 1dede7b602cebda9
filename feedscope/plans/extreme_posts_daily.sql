-- Each day's five most positive and five most negative posts.
WITH d AS (SELECT DISTINCT * FROM submission_polls),
final AS (
  SELECT post_id, score AS final_score FROM d WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, sighting_id DESC) = 1
),
cat AS (
  SELECT p.post_id, p.channel, p.title, p.created, f.final_score
  FROM (SELECT post_id, max(lower(trim(channel))) AS channel, max(title) AS title, max(make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000)) AS created
        FROM d GROUP BY post_id) p
  LEFT JOIN final f USING (post_id)
),
src AS (SELECT post_id AS id, title AS txt FROM cat),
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
posts AS (SELECT cat.*, sent.sentiment FROM cat JOIN sent ON sent.id = cat.post_id),
polar AS (
  SELECT *, CAST(created AS DATE) AS day,
         CASE WHEN sentiment > 0 THEN 'positive' ELSE 'negative' END AS polarity
  FROM posts WHERE created IS NOT NULL AND sentiment <> 0
)
SELECT day, polarity,
       CAST(row_number() OVER (PARTITION BY day, polarity ORDER BY abs(sentiment) DESC, final_score DESC NULLS LAST, post_id) AS INTEGER) AS rank,
       post_id, channel, title, sentiment
FROM polar
QUALIFY rank <= 5

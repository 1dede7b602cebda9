-- Per channel, titled posts containing a polarity term.
WITH d AS (SELECT DISTINCT * FROM submission_polls),
posts AS (SELECT post_id, max(lower(trim(channel))) AS channel, max(title) AS title FROM d GROUP BY post_id),
pol AS (SELECT list(lower(term)) AS terms FROM sentiment_lexicon WHERE kind = 'polarity'),
m AS (
  SELECT channel, len(list_intersect(regexp_extract_all(lower(title), '\p{L}+(?:''\p{L}+)?'), pol.terms)) > 0 AS matched
  FROM posts, pol WHERE title IS NOT NULL
)
SELECT channel, count(*) AS posts, count(*) FILTER (WHERE matched) AS matched_posts,
       count(*) FILTER (WHERE matched) / count(*) AS coverage
FROM m GROUP BY channel

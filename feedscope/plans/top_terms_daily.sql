-- Each day's ten most used title terms, counted once per post.
WITH d AS (SELECT DISTINCT * FROM submission_polls),
posts AS (
  SELECT post_id, max(title) AS title, max(make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000)) AS created FROM d GROUP BY post_id
),
terms AS (
  SELECT DISTINCT post_id, CAST(created AS DATE) AS day,
         unnest(regexp_extract_all(lower(title), '\p{L}+(?:''\p{L}+)?')) AS term
  FROM posts WHERE title IS NOT NULL AND created IS NOT NULL
),
counts AS (SELECT day, term, count(*) AS posts_with_term FROM terms WHERE length(term) >= 3 GROUP BY 1, 2)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY posts_with_term DESC, term) AS INTEGER) AS rank,
       term, posts_with_term
FROM counts
QUALIFY rank <= 10

-- Pairs of channels with the authors they share.
WITH active AS (
  SELECT DISTINCT lower(trim(channel)) AS channel, author
  FROM submission_polls
  WHERE author IS NOT NULL AND author <> '[deleted]' AND channel IS NOT NULL
),
sizes AS (SELECT channel, count(*) AS authors FROM active GROUP BY 1),
shared AS (
  SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS shared_authors
  FROM active a JOIN active b ON a.author = b.author AND a.channel < b.channel
  GROUP BY 1, 2
)
SELECT channel_a, channel_b, shared_authors, a.authors AS authors_a, b.authors AS authors_b,
       shared_authors / (a.authors + b.authors - shared_authors) AS jaccard
FROM shared JOIN sizes a ON a.channel = channel_a JOIN sizes b ON b.channel = channel_b

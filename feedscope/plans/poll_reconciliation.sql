-- Fetches whose reported count disagrees with what landed.
WITH p AS (SELECT poll_id, channel, timezone('UTC', started_at) AS started_at, status, returned FROM poll_runs), d AS (SELECT DISTINCT * FROM submission_polls),
l AS (SELECT poll_id, count(DISTINCT post_id) AS landed FROM d GROUP BY poll_id),
o AS (SELECT * FROM p WHERE status = 'ok')
SELECT coalesce(o.poll_id, l.poll_id) AS poll_id, o.channel, o.started_at, o.returned,
       coalesce(l.landed, 0) AS landed, o.returned - coalesce(l.landed, 0) AS missing
FROM o FULL OUTER JOIN l ON o.poll_id = l.poll_id
WHERE o.returned IS NULL OR o.returned <> coalesce(l.landed, 0)

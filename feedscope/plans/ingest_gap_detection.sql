-- Unfetched stretches longer than 10 minutes per channel.
WITH p AS (SELECT poll_id, channel, timezone('UTC', started_at) AS started_at, status, returned FROM poll_runs),
o AS (
  SELECT channel, started_at AS gap_end,
         lag(started_at) OVER (PARTITION BY channel ORDER BY started_at, poll_id) AS gap_start
  FROM p WHERE status = 'ok'
),
g AS (
  SELECT channel, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
  FROM o WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 > 10
)
SELECT g.channel, g.gap_start, g.gap_end, g.gap_minutes,
       (SELECT count(*) FROM p f WHERE f.channel = g.channel AND f.status <> 'ok'
          AND f.started_at > g.gap_start AND f.started_at < g.gap_end) AS failed_attempts
FROM g

-- Daily fetch health per channel.
WITH p AS (SELECT poll_id, channel, timezone('UTC', started_at) AS started_at, status, returned FROM poll_runs),
c AS (
  SELECT channel, CAST(started_at AS DATE) AS day, count(*) AS attempts,
         count(*) FILTER (WHERE status = 'ok') AS ok,
         count(*) FILTER (WHERE status = 'error') AS errors,
         count(*) FILTER (WHERE status = 'timeout') AS timeouts,
         count(*) FILTER (WHERE status = 'rate_limited') AS rate_limited
  FROM p GROUP BY 1, 2
),
g AS (
  SELECT channel, CAST(started_at AS DATE) AS day,
         (epoch_us(started_at) - epoch_us(lag(started_at) OVER (PARTITION BY channel, CAST(started_at AS DATE) ORDER BY started_at, poll_id))) / 60000000.0 AS gap
  FROM p WHERE status = 'ok'
),
m AS (SELECT channel, day, max(gap) AS max_gap_minutes FROM g GROUP BY 1, 2)
SELECT c.channel, c.day, c.attempts, c.ok, c.errors, c.timeouts, c.rate_limited,
       (c.attempts - c.ok) / c.attempts AS error_rate, m.max_gap_minutes
FROM c LEFT JOIN m USING (channel, day)

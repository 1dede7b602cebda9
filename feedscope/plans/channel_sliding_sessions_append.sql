-- Channel sessions that the watermark has closed at the end of the topic.
WITH m AS (
  SELECT partition, "offset", timezone('UTC', "timestamp") AS sent_at, value,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS v
  FROM topic_messages
),
j0 AS (SELECT *, CASE WHEN json_valid(v) THEN v END AS jv0 FROM m),
j1 AS (SELECT *, coalesce(json_type(jv0) = 'OBJECT', false) AS obj FROM j0),
j AS (SELECT *, CASE WHEN obj THEN jv0 END AS jv FROM j1),
dec AS (
  SELECT partition, "offset", sent_at, value, v, obj,
         CASE WHEN obj AND json_type(jv, '$.text') = 'VARCHAR' THEN json_extract_string(jv, '$.text') END AS text,
         CASE WHEN obj AND json_type(jv, '$.likes') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract_string(jv, '$.likes') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract_string(jv, '$.likes') AS INTEGER) END AS likes,
         CASE WHEN obj AND json_type(jv, '$.timestamp') = 'VARCHAR'
                   THEN try_strptime(json_extract_string(jv, '$.timestamp'), '%Y-%m-%d %H:%M:%S')
              WHEN obj AND json_type(jv, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                   THEN make_timestamp(CAST(json_extract_string(jv, '$.timestamp') AS BIGINT) * 1000000) END AS ts,
         CASE WHEN obj THEN json_type(jv, '$.likes') END AS likes_type,
         CASE WHEN obj AND json_type(jv, '$.channel') = 'VARCHAR' THEN lower(trim(json_extract_string(jv, '$.channel'))) END AS channel
  FROM j
),
e AS (SELECT channel, ts, likes FROM dec WHERE ts IS NOT NULL AND channel IS NOT NULL),
t AS (SELECT DISTINCT channel, ts FROM e),
g AS (
  SELECT channel, ts,
         CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM t WINDOW w AS (PARTITION BY channel ORDER BY ts)
),
s AS (SELECT channel, ts, sum(new_session) OVER (PARTITION BY channel ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT e.channel, min(e.ts) AS session_start, max(e.ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS messages, avg(e.likes) AS avg_likes
FROM e JOIN s USING (channel, ts)
GROUP BY e.channel, s.session
HAVING max(e.ts) + INTERVAL 30 MINUTE <= (SELECT max(ts) FROM e) - INTERVAL 10 MINUTE

-- Daily terms holding at least 1% of the day's message tokens.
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
occ AS (
  SELECT CAST(ts AS DATE) AS day, unnest(regexp_extract_all(lower(text), '\p{L}+(?:''\p{L}+)?')) AS term
  FROM dec WHERE text IS NOT NULL AND ts IS NOT NULL
),
c AS (SELECT day, term, count(*) AS approx_count FROM occ GROUP BY 1, 2),
t AS (SELECT day, count(*) AS total FROM occ GROUP BY 1)
SELECT c.day, c.term, c.approx_count FROM c JOIN t USING (day)
WHERE c.approx_count >= t.total * 0.01

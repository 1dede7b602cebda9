-- Hours whose sightings depart more than 3 standard deviations from the previous 24 hours.
WITH d AS (SELECT DISTINCT * FROM submission_polls),
c AS (SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS hour, count(*) AS sightings FROM d GROUP BY 1),
h AS (SELECT unnest(generate_series((SELECT min(hour) FROM c), (SELECT max(hour) FROM c), INTERVAL 1 HOUR)) AS hour),
f AS (SELECT h.hour, coalesce(c.sightings, 0) AS sightings FROM h LEFT JOIN c USING (hour)),
s AS (
  SELECT hour, sightings,
         avg(sightings) OVER w AS mean, stddev_pop(sightings) OVER w AS std, count(*) OVER w AS n
  FROM f
  WINDOW w AS (ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT hour, sightings, mean, std, (sightings - mean) / std AS z
FROM s WHERE n = 24 AND std > 0 AND abs((sightings - mean) / std) > 3

-- Valid distinct sightings as ingested into the history table.
WITH d AS (SELECT DISTINCT * FROM submission_polls),
ch AS (SELECT DISTINCT lower(trim(name)) AS ckey FROM channels)
SELECT d.sighting_id, lower(trim(d.channel)) AS channel, d.title AS text, d.score AS likes,
       make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS timestamp
FROM d JOIN ch ON lower(trim(d.channel)) = ch.ckey
WHERE d.created_utc IS NOT NULL

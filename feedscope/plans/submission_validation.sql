-- Every distinct record with its rejection reason.
WITH d AS (SELECT DISTINCT * FROM submission_polls),
ch AS (SELECT DISTINCT lower(trim(name)) AS ckey FROM channels)
SELECT d.sighting_id, d.post_id, lower(trim(d.channel)) AS channel_key,
       CASE WHEN ch.ckey IS NULL THEN 'unknown_channel'
            WHEN d.created_utc IS NULL THEN 'missing_created' END AS reason
FROM d LEFT JOIN ch ON lower(trim(d.channel)) = ch.ckey

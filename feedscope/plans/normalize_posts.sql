-- Each sighting reduced to a post.
SELECT post_id, channel, title AS text, score AS likes, make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS timestamp,
       timezone('UTC', fetched_at) AS fetched_at
FROM submission_polls

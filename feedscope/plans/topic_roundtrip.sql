-- Normalised posts as they come back from the topic.
SELECT title AS text, score AS likes, make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000) AS timestamp FROM submission_polls

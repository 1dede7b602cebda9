-- One copy of each landed record.
SELECT DISTINCT sighting_id, poll_id, channel, post_id, title, author, score, num_comments, upvote_ratio,
       created_utc, timezone('UTC', fetched_at) AS fetched_at
FROM submission_polls

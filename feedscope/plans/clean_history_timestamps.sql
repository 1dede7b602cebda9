-- History rows whose stored creation time parses as a real UTC time.
SELECT row_id, text, likes,
       coalesce(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'),
                try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S')) AS time
FROM post_history
WHERE coalesce(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'),
               try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S')) IS NOT NULL

-- Each post id once, from its earliest landing.
SELECT id, min(received_at) AT TIME ZONE 'UTC' AS received_at,
       arg_min_null(created_at, (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time))) AS created_at,
       arg_min_null(time, (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time))) AS time,
       arg_min_null(text, (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time))) AS text
FROM post_events GROUP BY id

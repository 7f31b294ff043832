-- One flat row per post id from its earliest landing.
WITH first AS (
  SELECT id, arg_min_null({'c': coalesce(created_at, time), 't': text, 'l': lang, 'u': "user"}, (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time), lang IS NULL, lang,
       "user".id IS NULL, "user".id, "user".name IS NULL, "user".name, "user".location IS NULL, "user".location, "user".followers_count IS NULL, "user".followers_count)) AS f
  FROM post_events GROUP BY id
)
SELECT id, f.c AS created_at, f.t AS text, f.l AS lang, f.u.id AS user_id, f.u.name AS user_name,
       f.u.location AS location, f.u.followers_count AS followers_count
FROM first

-- The ten most active authors over distinct posts with an author.
WITH posts AS (
  SELECT id, arg_min_null("user", (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time), "user".id IS NULL, "user".id, "user".name IS NULL, "user".name)) AS u FROM post_events WHERE "user" IS NOT NULL GROUP BY id
), counts AS (
  SELECT u.id AS user_id, max_by(u.name, id) AS user_name, CAST(count(*) AS BIGINT) AS n_posts FROM posts GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, user_id) AS INTEGER) AS rank, user_id, user_name, n_posts,
       n_posts / (SELECT sum(n_posts) FROM counts) AS share
FROM counts
ORDER BY n_posts DESC, user_id
LIMIT 10

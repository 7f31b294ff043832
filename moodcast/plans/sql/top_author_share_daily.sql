-- Per posting day: the author with most distinct posts (smaller id on ties) and their share.
WITH p AS (
  SELECT id,
         arg_min_null("user", (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time), "user".id IS NULL, "user".id, "user".name IS NULL, "user".name)) AS u,
         arg_min_null(coalesce(created_at, time), (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time), "user".id IS NULL, "user".id, "user".name IS NULL, "user".name)) AS raw
  FROM post_events WHERE "user" IS NOT NULL GROUP BY id
), m AS (
  SELECT id, u,
         regexp_extract(raw, '^[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4}) ([0-9]{4})$',
                        ['mon', 'dd', 'clock', 'off', 'yyyy']) AS g
  FROM p
), d AS (
  SELECT u.id AS user_id, CAST(strptime(g.yyyy || '-' || g.mon || '-' || g.dd, '%Y-%b-%d') AS DATE) AS date
  FROM m
  WHERE try_strptime(g.yyyy || '-' || g.mon || '-' || g.dd || ' ' || g.clock || ' ' || g.off, '%Y-%b-%d %H:%M:%S %z') IS NOT NULL
), a AS (
  SELECT date, user_id, count(*) AS n FROM d GROUP BY 1, 2
), r AS (
  SELECT date, user_id, n, sum(n) OVER (PARTITION BY date) AS n_posts,
         row_number() OVER (PARTITION BY date ORDER BY n DESC, user_id NULLS LAST) AS rk
  FROM a
)
SELECT date, CAST(n_posts AS BIGINT) AS n_posts, user_id AS top_user_id, CAST(n AS BIGINT) AS top_posts,
       n / n_posts AS top_share
FROM r WHERE rk = 1

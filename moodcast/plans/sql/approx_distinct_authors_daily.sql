-- Per posting day: distinct authors of landed rows with an author, and distinct posts (counted exactly).
WITH p AS (
  SELECT id, arg_min_null(coalesce(created_at, time), (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time))) AS raw
  FROM post_events GROUP BY id
), m AS (
  SELECT id,
         regexp_extract(raw, '^[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4}) ([0-9]{4})$',
                        ['mon', 'dd', 'clock', 'off', 'yyyy']) AS g
  FROM p
), d AS (
  SELECT id, CAST(strptime(g.yyyy || '-' || g.mon || '-' || g.dd, '%Y-%b-%d') AS DATE) AS date
  FROM m
  WHERE try_strptime(g.yyyy || '-' || g.mon || '-' || g.dd || ' ' || g.clock || ' ' || g.off, '%Y-%b-%d %H:%M:%S %z') IS NOT NULL
)
SELECT d.date, CAST(count(DISTINCT e."user".id) AS BIGINT) AS n_authors, CAST(count(DISTINCT e.id) AS BIGINT) AS n_posts
FROM post_events e JOIN d ON d.id = e.id
WHERE e."user" IS NOT NULL
GROUP BY d.date

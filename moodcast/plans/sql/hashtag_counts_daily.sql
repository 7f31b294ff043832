-- Per posting day and lower-cased hashtag: distinct posts carrying it.
WITH p AS (
  SELECT id, arg_min_null(text, (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time))) FILTER (text IS NOT NULL) AS text, arg_min_null(coalesce(created_at, time), (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time))) AS raw
  FROM post_events GROUP BY id HAVING count(text) > 0
), m AS (
  SELECT id, text,
         regexp_extract(raw, '^[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4}) ([0-9]{4})$',
                        ['mon', 'dd', 'clock', 'off', 'yyyy']) AS g
  FROM p
), d AS (
  SELECT id, text, CAST(try_strptime(g.yyyy || '-' || g.mon || '-' || g.dd, '%Y-%b-%d') AS DATE) AS date,
         try_strptime(g.yyyy || '-' || g.mon || '-' || g.dd || ' ' || g.clock || ' ' || g.off, '%Y-%b-%d %H:%M:%S %z') AS inst
  FROM m
), tags AS (
  SELECT DISTINCT id, date, lower(unnest(regexp_extract_all(text, '#([A-Za-z0-9_]+)', 1))) AS hashtag
  FROM d WHERE inst IS NOT NULL
)
SELECT date, hashtag, CAST(count(*) AS BIGINT) AS n_posts FROM tags GROUP BY 1, 2

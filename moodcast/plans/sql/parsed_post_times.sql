-- Per post id: the posting time as written, its written day and clock, and the UTC instant.
WITH p AS (
  SELECT id, arg_min_null(coalesce(created_at, time), (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time))) AS raw FROM post_events GROUP BY id
), m AS (
  SELECT id, raw,
         regexp_extract(raw, '^[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4}) ([0-9]{4})$',
                        ['mon', 'dd', 'clock', 'off', 'yyyy']) AS g
  FROM p
), v AS (
  SELECT id, raw, g,
         try_strptime(g.yyyy || '-' || g.mon || '-' || g.dd || ' ' || g.clock || ' ' || g.off, '%Y-%b-%d %H:%M:%S %z') AS inst
  FROM m
)
SELECT id, raw,
       CASE WHEN inst IS NOT NULL THEN CAST(strptime(g.yyyy || '-' || g.mon || '-' || g.dd, '%Y-%b-%d') AS DATE) END AS date,
       CASE WHEN inst IS NOT NULL THEN g.clock END AS time,
       inst AT TIME ZONE 'UTC' AS ts
FROM v

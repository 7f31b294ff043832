-- Per UTC landing day: rows, distinct ids, null texts, unreadable posting times and late rows.
WITH m AS (
  SELECT id, text, received_at AT TIME ZONE 'UTC' AS landed,
         regexp_extract(coalesce(created_at, time), '^[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4}) ([0-9]{4})$',
                        ['mon', 'dd', 'clock', 'off', 'yyyy']) AS g
  FROM post_events
), t AS (
  SELECT id, text, landed,
         try_strptime(g.yyyy || '-' || g.mon || '-' || g.dd || ' ' || g.clock || ' ' || g.off, '%Y-%b-%d %H:%M:%S %z') AT TIME ZONE 'UTC' AS posted
  FROM m
)
SELECT CAST(landed AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT id) AS BIGINT) AS n_ids,
       CAST(count(*) FILTER (WHERE text IS NULL) AS BIGINT) AS n_null_text,
       CAST(count(*) FILTER (WHERE posted IS NULL) AS BIGINT) AS n_bad_time,
       CAST(count(*) FILTER (WHERE posted IS NOT NULL AND landed > posted + INTERVAL 1 HOUR) AS BIGINT) AS n_late
FROM t GROUP BY 1

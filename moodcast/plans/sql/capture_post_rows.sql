-- Captured rows with the posting time parsed (written day, UTC instant) and the follower count renamed.
WITH m AS (
  SELECT *, regexp_extract(created_at, '^[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4}) ([0-9]{4})$',
                                   ['mon', 'dd', 'clock', 'off', 'yyyy']) AS g
  FROM capture_rows
), v AS (
  SELECT *, try_strptime(g.yyyy || '-' || g.mon || '-' || g.dd || ' ' || g.clock || ' ' || g.off, '%Y-%b-%d %H:%M:%S %z') AS inst FROM m
)
SELECT batch_no, inst AT TIME ZONE 'UTC' AS ts,
       CASE WHEN inst IS NOT NULL THEN CAST(strptime(g.yyyy || '-' || g.mon || '-' || g.dd, '%Y-%b-%d') AS DATE) END AS date,
       text, user_id_str, user_name, user_location, user_followers_count AS followers_count
FROM v

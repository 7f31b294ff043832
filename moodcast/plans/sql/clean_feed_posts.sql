-- Distinct posts with text and a readable time: written day and clock, normalised link-free text.
WITH landed AS (
  SELECT *, regexp_extract(coalesce(created_at, time), '^[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4}) ([0-9]{4})$',
                           ['mon', 'dd', 'clock', 'off', 'yyyy']) AS w
  FROM post_events
), p AS (
  SELECT id,
         arg_min_null(text, (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time))) AS text,
         arg_min_null(coalesce(created_at, time), (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time))) AS raw
  FROM landed
  WHERE text IS NOT NULL
    AND try_strptime(w.yyyy || '-' || w.mon || '-' || w.dd || ' ' || w.clock || ' ' || w.off, '%Y-%b-%d %H:%M:%S %z') IS NOT NULL
  GROUP BY id
), m AS (
  SELECT id, text,
         regexp_extract(raw, '^[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4}) ([0-9]{4})$',
                        ['mon', 'dd', 'clock', 'off', 'yyyy']) AS g
  FROM p
), v AS (
  SELECT id, text, g,
         try_strptime(g.yyyy || '-' || g.mon || '-' || g.dd || ' ' || g.clock || ' ' || g.off, '%Y-%b-%d %H:%M:%S %z') AS inst
  FROM m
), n AS (
  SELECT id, CAST(strptime(g.yyyy || '-' || g.mon || '-' || g.dd, '%Y-%b-%d') AS DATE) AS date, g.clock AS time,
         regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))), '[^A-Za-z0-9_]', ' ', 'g') AS norm
  FROM v WHERE inst IS NOT NULL
)
SELECT id, date, time,
       CASE WHEN strpos(norm, 'https') > 0 THEN substr(norm, 1, strpos(norm, 'https') - 1) ELSE norm END AS text
FROM n

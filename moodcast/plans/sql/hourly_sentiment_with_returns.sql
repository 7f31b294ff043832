-- Per UTC hour: the feed's mean word-list score and BTC's close and return on the previous hour with ticks.
WITH lists AS (
  SELECT list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) FILTER (WHERE list = 'stop') AS stop,
         list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) FILTER (WHERE list = 'positive') AS pos,
         list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) FILTER (WHERE list = 'negative') AS neg
  FROM word_lists
), p AS (
  SELECT id,
         arg_min_null(text, (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time))) FILTER (text IS NOT NULL) AS text,
         arg_min_null(coalesce(created_at, time), (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time))) AS raw
  FROM post_events GROUP BY id HAVING count(text) > 0
), pm AS (
  SELECT id, text,
         regexp_extract(raw, '^[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4}) ([0-9]{4})$',
                        ['mon', 'dd', 'clock', 'off', 'yyyy']) AS g
  FROM p
), posts AS (
  SELECT id, text, CAST(strptime(g.yyyy || '-' || g.mon || '-' || g.dd, '%Y-%b-%d') AS DATE) AS date,
         try_strptime(g.yyyy || '-' || g.mon || '-' || g.dd || ' ' || g.clock || ' ' || g.off, '%Y-%b-%d %H:%M:%S %z') AT TIME ZONE 'UTC' AS ts
  FROM pm
  WHERE try_strptime(g.yyyy || '-' || g.mon || '-' || g.dd || ' ' || g.clock || ' ' || g.off, '%Y-%b-%d %H:%M:%S %z') IS NOT NULL
), t AS (
  SELECT id, ts, pos, neg, list_filter(list_transform(string_split(replace(text, 'İ', 'i' || chr(775)), ' '), lambda w: lower(w)),
                     lambda w: regexp_full_match(w, '[a-z]+') AND NOT list_contains(coalesce(stop, []), w)) AS tokens FROM posts, lists
), mood AS (
  SELECT date_trunc('hour', ts) AS hour, CAST(count(*) AS BIGINT) AS n_posts, avg(coalesce(list_sum(list_transform(tokens, lambda w:
           CASE WHEN list_contains(coalesce(pos, []), w) THEN 1
                WHEN list_contains(coalesce(neg, []), w) THEN -1 ELSE 0 END)), 0)) AS avg_score
  FROM t GROUP BY 1
), ticks AS (
  SELECT DISTINCT tick_id, ts AT TIME ZONE 'UTC' AS ts, price FROM price_ticks WHERE asset = 'BTC' AND price > 0
), closes AS (
  SELECT date_trunc('hour', ts) AS hour, arg_max(price, (ts, tick_id)) AS close FROM ticks GROUP BY 1
), rets AS (
  SELECT hour, close, close / lag(close) OVER (ORDER BY hour) - 1 AS ret FROM closes
)
SELECT m.hour, m.n_posts, m.avg_score, r.close, r.ret FROM mood m JOIN rets r ON r.hour = m.hour

-- Per asset: a fit of the next day's change on the mood of posts naming it, and the forecast from its latest day.
WITH lists AS (
  SELECT list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) FILTER (WHERE list = 'stop') AS stop,
         list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) FILTER (WHERE list = 'positive') AS pos,
         list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) FILTER (WHERE list = 'negative') AS neg
  FROM word_lists
), landed AS (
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
), posts AS (
  SELECT id, text, CAST(strptime(g.yyyy || '-' || g.mon || '-' || g.dd, '%Y-%b-%d') AS DATE) AS date FROM m
), mdays AS (
  SELECT asset, try_cast(replace(date, '/', '-') AS DATE) AS d, price
  FROM market_days WHERE regexp_full_match(replace(date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), prices AS (
  SELECT asset, d AS date, max(price) AS price FROM mdays WHERE d IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
), deltas AS (
  SELECT asset, date, price,
         price - lag(price) OVER (PARTITION BY asset ORDER BY date) AS price_diff,
         lead(price) OVER (PARTITION BY asset ORDER BY date) - price AS next_diff
  FROM prices
), scored AS (
  SELECT id, date, text, coalesce(list_sum(list_transform(tokens, lambda w:
           CASE WHEN list_contains(coalesce(pos, []), w) THEN 1
                WHEN list_contains(coalesce(neg, []), w) THEN -1 ELSE 0 END)), 0) AS score
  FROM (SELECT id, date, text, pos, neg, list_filter(list_transform(string_split(replace(text, 'İ', 'i' || chr(775)), ' '), lambda w: lower(w)),
                     lambda w: regexp_full_match(w, '[a-z]+') AND NOT list_contains(coalesce(stop, []), w)) AS tokens FROM posts, lists)
), moods AS (
  SELECT a.asset, s.date, avg(s.score) AS score
  FROM scored s JOIN (SELECT DISTINCT asset FROM market_days) a ON regexp_matches(lower(s.text), '\$' || lower(a.asset) || '([^a-z0-9]|$)')
  GROUP BY 1, 2
), days AS (
  SELECT asset, date, score, next_diff FROM deltas JOIN moods USING (asset, date)
), bounds AS (
  SELECT asset, min(score) FILTER (next_diff IS NOT NULL) AS mn, max(score) FILTER (next_diff IS NOT NULL) AS mx FROM days GROUP BY asset
), scaled AS (
  SELECT *, CASE WHEN mx > mn THEN (score - mn) / (mx - mn) * 20 - 10 END AS x FROM days JOIN bounds USING (asset)
)
SELECT asset, count(next_diff) AS n_fit_days, sum(x * next_diff) / sum(x * x) FILTER (next_diff IS NOT NULL) AS weight,
       max(date) AS date, arg_max(score, date) AS score,
       arg_max(x, date) * sum(x * next_diff) / sum(x * x) FILTER (next_diff IS NOT NULL) AS predicted_diff
FROM scaled GROUP BY asset

-- Per author: how often the mood of their posts of a day matched the direction of BTC's next price change.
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
  SELECT id, arg_min_null({'t': text, 'w': w, 'u': "user"}, (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time), lang IS NULL, lang,
       "user".id IS NULL, "user".id, "user".name IS NULL, "user".name, "user".location IS NULL, "user".location, "user".followers_count IS NULL, "user".followers_count)) AS f
  FROM landed
  WHERE text IS NOT NULL AND "user".id IS NOT NULL
    AND try_strptime(w.yyyy || '-' || w.mon || '-' || w.dd || ' ' || w.clock || ' ' || w.off, '%Y-%b-%d %H:%M:%S %z') IS NOT NULL
  GROUP BY id
), tokens AS (
  SELECT id, f.u.id AS user_id, f.u.name AS user_name, CAST(strptime(f.w.yyyy || '-' || f.w.mon || '-' || f.w.dd, '%Y-%b-%d') AS DATE) AS date, pos, neg,
         list_filter(list_transform(string_split(replace(f.t, 'İ', 'i' || chr(775)), ' '), lambda w: lower(w)),
                     lambda w: regexp_full_match(w, '[a-z]+') AND NOT list_contains(coalesce(stop, []), w)) AS tokens
  FROM p, lists
), scored AS (
  SELECT id, user_id, user_name, date, coalesce(list_sum(list_transform(tokens, lambda w:
           CASE WHEN list_contains(coalesce(pos, []), w) THEN 1
                WHEN list_contains(coalesce(neg, []), w) THEN -1 ELSE 0 END)), 0) AS score
  FROM tokens
), mdays AS (
  SELECT asset, try_cast(replace(date, '/', '-') AS DATE) AS d, price
  FROM market_days WHERE regexp_full_match(replace(date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), prices AS (
  SELECT asset, d AS date, max(price) AS price FROM mdays WHERE d IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
), deltas AS (
  SELECT date, price - lag(price) OVER (ORDER BY date) AS price_diff, lead(price) OVER (ORDER BY date) - price AS next_diff
  FROM prices WHERE asset = 'BTC'
), names AS (
  SELECT user_id, arg_max_null(user_name, id) AS user_name FROM scored GROUP BY user_id
), calls AS (
  SELECT user_id, date, sum(score) AS mood FROM scored GROUP BY user_id, date HAVING sum(score) <> 0
)
SELECT user_id, any_value(n.user_name) AS user_name, count(*) AS n_calls, count(*) FILTER (sign(mood) = sign(next_diff)) AS n_hits,
       count(*) FILTER (sign(mood) = sign(next_diff)) / count(*) AS hit_share
FROM calls JOIN deltas USING (date) JOIN names n USING (user_id) WHERE next_diff <> 0 GROUP BY user_id

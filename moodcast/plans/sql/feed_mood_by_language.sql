-- Per posting day and language: distinct posts, mean word-list score and share of score-0 posts.
WITH lists AS (
  SELECT list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) FILTER (WHERE list = 'stop') AS stop,
         list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) FILTER (WHERE list = 'positive') AS pos,
         list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) FILTER (WHERE list = 'negative') AS neg
  FROM word_lists
), p AS (
  SELECT id,
         arg_min_null(text, (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time), lang IS NULL, lang)) FILTER (text IS NOT NULL) AS text,
         arg_min_null(lang, (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time), lang IS NULL, lang)) FILTER (text IS NOT NULL) AS lang,
         arg_min_null(coalesce(created_at, time), (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time), lang IS NULL, lang)) AS raw
  FROM post_events GROUP BY id HAVING count(text) > 0
), m AS (
  SELECT id, text, lang,
         regexp_extract(raw, '^[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4}) ([0-9]{4})$',
                        ['mon', 'dd', 'clock', 'off', 'yyyy']) AS g
  FROM p
), posts AS (
  SELECT id, text, lang, CAST(strptime(g.yyyy || '-' || g.mon || '-' || g.dd, '%Y-%b-%d') AS DATE) AS date
  FROM m
  WHERE try_strptime(g.yyyy || '-' || g.mon || '-' || g.dd || ' ' || g.clock || ' ' || g.off, '%Y-%b-%d %H:%M:%S %z') IS NOT NULL
), t AS (
  SELECT date, lang, pos, neg,
         list_filter(list_transform(string_split(replace(text, 'İ', 'i' || chr(775)), ' '), lambda w: lower(w)),
                     lambda w: regexp_full_match(w, '[a-z]+') AND NOT list_contains(coalesce(stop, []), w)) AS tokens
  FROM posts, lists
), s AS (
  SELECT date, lang, coalesce(list_sum(list_transform(tokens, lambda w:
           CASE WHEN list_contains(coalesce(pos, []), w) THEN 1
                WHEN list_contains(coalesce(neg, []), w) THEN -1 ELSE 0 END)), 0) AS score
  FROM t
)
SELECT date, lang, CAST(count(*) AS BIGINT) AS n_posts, avg(score) AS avg_score,
       avg(CASE WHEN score = 0 THEN 1.0 ELSE 0.0 END) AS neutral_share
FROM s GROUP BY date, lang

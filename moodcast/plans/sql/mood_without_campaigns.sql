-- Per posting day: mean word-list score with and without messages of four words or more that ten posts carry.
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
), nb AS (
  SELECT list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) AS words FROM word_lists WHERE list = 'stop_nb'
), told AS (
  SELECT id, date, text, list_filter(regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    regexp_replace(regexp_replace(regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))),
      '\n', '', 'g'),
      'rt[ \t\n\v\f\r]+', '', 'g'),
      '[ \t\n\v\f\r]+@[A-Za-z0-9_]+', '', 'g'),
      '@[A-Za-z0-9_]+', '', 'g'),
      '[ \t\n\v\f\r]+#[A-Za-z0-9_]+', '', 'g'),
      '#[A-Za-z0-9_]+', '', 'g'),
      'htt(?:p|ps)?://[A-Za-z0-9_/%.\-]+', '', 'g'),
      'htt(?:p|ps)?//[A-Za-z0-9_/%.\-]+[ \t\n\v\f\r]+', '', 'g'),
      'htt(?:p|ps)?//[A-Za-z0-9_/%.\-]+', '', 'g'), '[^A-Za-z0-9_]+'),
                   lambda w: regexp_full_match(w, '[a-z]+') AND NOT list_contains(coalesce(nb.words, []), w)) AS message
  FROM posts, nb
), scored AS (
  SELECT id, date, message, count(*) OVER (PARTITION BY message) >= 10 AND len(message) >= 4 AS campaign,
         coalesce(list_sum(list_transform(tokens, lambda w:
           CASE WHEN list_contains(coalesce(pos, []), w) THEN 1
                WHEN list_contains(coalesce(neg, []), w) THEN -1 ELSE 0 END)), 0) AS score
  FROM (SELECT id, date, message, pos, neg, list_filter(list_transform(string_split(replace(text, 'İ', 'i' || chr(775)), ' '), lambda w: lower(w)),
                     lambda w: regexp_full_match(w, '[a-z]+') AND NOT list_contains(coalesce(stop, []), w)) AS tokens FROM told, lists)
)
SELECT date, count(*) AS n_posts, count(*) FILTER (campaign) AS n_campaign_posts, avg(score) AS avg_score,
       avg(score) FILTER (NOT campaign) AS avg_score_without
FROM scored GROUP BY date

-- Per post: space-split, lower-cased, letter-only tokens without 'stop' words.
WITH stop AS (
  SELECT list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) AS words
  FROM word_lists WHERE list = 'stop'
), p AS (
  SELECT id, arg_min_null(text, (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time))) AS text FROM post_events WHERE text IS NOT NULL GROUP BY id
)
SELECT id,
       list_filter(list_transform(string_split(replace(text, 'İ', 'i' || chr(775)), ' '), lambda w: lower(w)),
                   lambda w: regexp_full_match(w, '[a-z]+') AND NOT list_contains(stop.words, w)) AS tokens
FROM p, stop

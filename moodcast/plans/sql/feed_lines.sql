-- Display line of every non-neutral post: bracketed score, first line cut to 80 characters, '...'.
WITH lists AS (
  SELECT list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) FILTER (WHERE list = 'stop') AS stop,
         list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) FILTER (WHERE list = 'positive') AS pos,
         list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) FILTER (WHERE list = 'negative') AS neg
  FROM word_lists
), p AS (
  SELECT id, arg_min_null(text, (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time))) AS text
  FROM post_events WHERE text IS NOT NULL GROUP BY id
), t AS (
  SELECT id, text, pos, neg,
         list_filter(list_transform(string_split(replace(text, 'İ', 'i' || chr(775)), ' '), lambda w: lower(w)),
                     lambda w: regexp_full_match(w, '[a-z]+') AND NOT list_contains(coalesce(stop, []), w)) AS tokens
  FROM p, lists
), s AS (
  SELECT id, text, len(tokens) AS n,
         coalesce(list_sum(list_transform(tokens, lambda w:
           CASE WHEN list_contains(coalesce(pos, []), w) THEN 1
                WHEN list_contains(coalesce(neg, []), w) THEN -1 ELSE 0 END)), 0) AS score
  FROM t
)
SELECT id, '[ ' || CASE WHEN score BETWEEN 0 AND 9 THEN ' ' ELSE '' END || CAST(score AS VARCHAR) || ' ] ' || substr(split_part(text, chr(10), 1), 1, 80) || '...' AS line
FROM s WHERE n > 0 AND score <> 0

-- The 100 most frequent scorer tokens (count order, then word), kept when above half of total/100.
WITH stop AS (
  SELECT list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) AS words
  FROM word_lists WHERE list = 'stop_nb'
), p AS (
  SELECT id, arg_min_null(text, (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time))) AS text
  FROM post_events WHERE text IS NOT NULL GROUP BY id
), s AS (
  SELECT id,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    regexp_replace(regexp_replace(regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))),
      '\n', '', 'g'),
      'rt[ \t\n\v\f\r]+', '', 'g'),
      '[ \t\n\v\f\r]+@[A-Za-z0-9_]+', '', 'g'),
      '@[A-Za-z0-9_]+', '', 'g'),
      '[ \t\n\v\f\r]+#[A-Za-z0-9_]+', '', 'g'),
      '#[A-Za-z0-9_]+', '', 'g'),
      'htt(?:p|ps)?://[A-Za-z0-9_/%.\-]+', '', 'g'),
      'htt(?:p|ps)?//[A-Za-z0-9_/%.\-]+[ \t\n\v\f\r]+', '', 'g'),
      'htt(?:p|ps)?//[A-Za-z0-9_/%.\-]+', '', 'g') AS clean
  FROM p
), t AS (
  SELECT id, list_filter(regexp_split_to_array(clean, '[^A-Za-z0-9_]+'),
                         lambda w: regexp_full_match(w, '[a-z]+') AND NOT list_contains(stop.words, w)) AS tokens
  FROM s, stop
), words AS (
  SELECT unnest(tokens) AS word FROM t
), counts AS (
  SELECT word, count(*) AS n FROM words GROUP BY word
), top AS (
  SELECT word, n FROM counts ORDER BY n DESC, word LIMIT 100
)
SELECT word, CAST(n AS BIGINT) AS n FROM top WHERE n * 200 >= (SELECT count(*) FROM words)

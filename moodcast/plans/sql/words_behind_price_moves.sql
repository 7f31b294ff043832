-- On the 20 days with the largest BTC price changes: the words that stand out against all other days, by likelihood ratio.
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
), mdays AS (
  SELECT asset, try_cast(replace(date, '/', '-') AS DATE) AS d, price
  FROM market_days WHERE regexp_full_match(replace(date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), prices AS (
  SELECT asset, d AS date, max(price) AS price FROM mdays WHERE d IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
), deltas AS (
  SELECT date, price - lag(price) OVER (ORDER BY date) AS price_diff, lead(price) OVER (ORDER BY date) - price AS next_diff
  FROM prices WHERE asset = 'BTC'
), sizes AS (
  SELECT date, count(*) AS size FROM told GROUP BY date
), moves AS (
  SELECT date, size, price_diff FROM sizes JOIN deltas USING (date) WHERE price_diff IS NOT NULL ORDER BY abs(price_diff) DESC, date LIMIT 20
), words AS (
  SELECT date, unnest(list_distinct(message)) AS word FROM told
), totals AS (
  SELECT word, count(*) AS total FROM words GROUP BY word
), found AS (
  SELECT date, price_diff, word, count(*) AS a, any_value(total) AS total,
         any_value(total) * (any_value(size) / (SELECT sum(size) FROM sizes)) AS e
  FROM words JOIN moves USING (date) JOIN totals USING (word) GROUP BY date, price_diff, word
), strong AS (
  SELECT *, round(2 * (a * ln(a / e) + CASE WHEN total > a THEN (total - a) * ln((total - a) / (total - e)) ELSE 0 END), 6) AS strength
  FROM found WHERE a >= 5 AND a > e
)
SELECT date, price_diff, row_number() OVER (PARTITION BY date ORDER BY strength DESC, word) AS rank, word, a AS n_posts, strength
FROM strong QUALIFY rank <= 10

-- Per BTC-priced day: all good labelled (text, score) pairs sorted by text then score.
WITH split AS (
  SELECT regexp_matches(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$') AS ok,
         regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 1) AS t,
         regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 2) AS body,
         regexp_replace(regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 3), '^\s+|\s+$', '', 'g') AS s
  FROM scored_lines
), scored AS (
  SELECT CAST(CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?')
              THEN try_strptime(substr(t, 1, 10) || ' ' || substr(t, 12, 8), '%Y-%m-%d %H:%M:%S') END AS DATE) AS date,
         body AS text,
         CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(s AS DOUBLE) END AS score, ok
  FROM split
), good AS (
  SELECT date, text, score FROM scored WHERE ok AND date IS NOT NULL AND score IS NOT NULL AND isfinite(score)
), days AS (
  SELECT asset, try_cast(replace(date, '/', '-') AS DATE) AS d, price
  FROM market_days WHERE regexp_full_match(replace(date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), prices AS (
  SELECT asset, d AS date, max(price) AS price FROM days WHERE d IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
), deltas AS (
  SELECT date, price, price - lag(price) OVER (ORDER BY date) AS price_diff FROM prices WHERE asset = 'BTC'
)
SELECT g.date, any_value(x.price) AS price, any_value(x.price_diff) AS price_diff, CAST(count(*) AS BIGINT) AS n_posts,
       list({'text': g.text, 'score': g.score} ORDER BY g.text, g.score) AS posts
FROM good g JOIN deltas x ON g.date = x.date
GROUP BY g.date

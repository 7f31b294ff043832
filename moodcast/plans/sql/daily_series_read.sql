-- The BTC training table as it reads back from its CSV file.
WITH split AS (
  SELECT line_no,
         regexp_matches(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$') AS ok,
         regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 1) AS t,
         regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 2) AS body,
         regexp_replace(regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 3), '^\s+|\s+$', '', 'g') AS s
  FROM scored_lines
), parsed AS (
  SELECT line_no, body, ok,
         CAST(CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?')
              THEN try_strptime(substr(t, 1, 10) || ' ' || substr(t, 12, 8), '%Y-%m-%d %H:%M:%S') END AS DATE) AS date,
         CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(s AS DOUBLE) END AS score
  FROM split
), good AS (
  SELECT line_no, date, body AS text, score FROM parsed
  WHERE ok AND date IS NOT NULL AND score IS NOT NULL AND isfinite(score)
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
)
SELECT g.date, avg(g.score) AS score, any_value(d.price_diff) AS price_diff
FROM good g JOIN deltas d ON d.date = g.date AND d.asset = 'BTC'
WHERE d.price_diff IS NOT NULL
GROUP BY g.date

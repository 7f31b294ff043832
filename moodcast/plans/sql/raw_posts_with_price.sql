-- Raw posts on BTC-priced days with normalised text.
WITH mdays AS (
  SELECT asset, try_cast(replace(date, '/', '-') AS DATE) AS d, price
  FROM market_days WHERE regexp_full_match(replace(date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), prices AS (
  SELECT asset, d AS date, max(price) AS price FROM mdays WHERE d IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
), deltas AS (
  SELECT asset, date, price,
         price - lag(price) OVER (PARTITION BY asset ORDER BY date) AS price_diff,
         lead(price) OVER (PARTITION BY asset ORDER BY date) - price AS next_diff
  FROM prices
), split AS (
  SELECT line_no,
         regexp_matches(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$') AS ok,
         regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 1) AS u,
         regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 2) AS body,
         regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 3) AS t
  FROM raw_post_lines
), dated AS (
  SELECT line_no, u, body, regexp_extract(t, '^([^T ]*)', 1) AS day_text FROM split WHERE ok
), good AS (
  SELECT line_no, u, body, try_cast(day_text AS DATE) AS date FROM dated
  WHERE regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT g.line_no, g.date, g.u AS "user", d.price, d.price_diff,
       regexp_replace(lower(replace(g.body, 'İ', 'i' || chr(775))), '[^A-Za-z0-9_]', ' ', 'g') AS text
FROM good g JOIN deltas d ON d.date = g.date AND d.asset = 'BTC'
WHERE g.date IS NOT NULL

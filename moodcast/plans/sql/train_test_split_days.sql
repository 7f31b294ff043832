-- Training days (BTC) with the seeded MD5 fraction of '11:<date>' and the 60/40 assignment.
WITH split AS (
  SELECT regexp_matches(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$') AS ok,
         regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 1) AS t,
         regexp_replace(regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 3), '^\s+|\s+$', '', 'g') AS s
  FROM scored_lines
), scored AS (
  SELECT CAST(CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?')
              THEN try_strptime(substr(t, 1, 10) || ' ' || substr(t, 12, 8), '%Y-%m-%d %H:%M:%S') END AS DATE) AS date,
         CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(s AS DOUBLE) END AS score, ok
  FROM split
), days AS (
  SELECT asset, try_cast(replace(date, '/', '-') AS DATE) AS d, price
  FROM market_days WHERE regexp_full_match(replace(date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), prices AS (
  SELECT asset, d AS date, max(price) AS price FROM days WHERE d IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
), deltas AS (
  SELECT date, price - lag(price) OVER (ORDER BY date) AS price_diff FROM prices WHERE asset = 'BTC'
), training AS (
  SELECT DISTINCT s.date FROM scored s JOIN deltas d ON s.date = d.date
  WHERE s.ok AND s.date IS NOT NULL AND s.score IS NOT NULL AND isfinite(s.score) AND d.price_diff IS NOT NULL
)
SELECT date, h, h < 0.6 AS is_train
FROM (SELECT date, CAST(('0x' || substr(md5('11:' || strftime(date, '%Y-%m-%d')), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS h
      FROM training)

-- Per market asset: correlation of daily mean labelled score with same-day and next-day change.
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
), daily AS (
  SELECT date, avg(score) AS avg_score FROM good GROUP BY date
), j AS (
  SELECT d.asset, s.avg_score, d.price_diff, d.next_diff FROM deltas d JOIN daily s ON s.date = d.date
), stats AS (
  SELECT asset,
         count(*) FILTER (WHERE price_diff IS NOT NULL) AS n_days,
         corr(price_diff, avg_score) FILTER (WHERE price_diff IS NOT NULL) AS c1,
         count(*) FILTER (WHERE next_diff IS NOT NULL) AS n_next,
         corr(next_diff, avg_score) FILTER (WHERE next_diff IS NOT NULL) AS c2
  FROM j GROUP BY asset
)
SELECT a.asset, CAST(coalesce(s.n_days, 0) AS BIGINT) AS n_days,
       CASE WHEN s.n_days >= 2 AND isfinite(s.c1) THEN s.c1 END AS corr_same_day,
       CAST(coalesce(s.n_next, 0) AS BIGINT) AS n_next,
       CASE WHEN s.n_next >= 2 AND isfinite(s.c2) THEN s.c2 END AS corr_next_day
FROM (SELECT DISTINCT asset FROM market_days) a LEFT JOIN stats s ON s.asset = a.asset

-- Per asset and method: errors of the walk-forward forecast and of simple guesses on the same days.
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
), means AS (
  SELECT date, avg(score) AS score FROM good GROUP BY date
), days AS (
  SELECT asset, date, score, next_diff FROM deltas JOIN means USING (date) WHERE next_diff IS NOT NULL
), bounds AS (
  SELECT d.asset, d.date, d.score, d.next_diff, min(e.score) AS mn, max(e.score) AS mx
  FROM days d JOIN days e ON e.asset = d.asset AND e.date < d.date
  GROUP BY ALL HAVING count(*) >= 30
), fits AS (
  SELECT b.asset, b.date, b.score, b.next_diff, b.mn, b.mx,
         sum(((e.score - mn) / (mx - mn) * 20 - 10) * e.next_diff) / sum(((e.score - mn) / (mx - mn) * 20 - 10) ** 2) AS weight
  FROM bounds b JOIN days e ON e.asset = b.asset AND e.date < b.date
  GROUP BY ALL
), forecasts AS (
  SELECT asset, date, score, next_diff, weight, weight * ((score - mn) / (mx - mn) * 20 - 10) AS predicted_diff
  FROM fits WHERE mx > mn
), guesses AS (
  SELECT asset, next_diff, 'model' AS method, predicted_diff AS guess FROM forecasts
  UNION ALL SELECT asset, next_diff, 'page', 5000 * weight * score FROM forecasts
  UNION ALL SELECT asset, next_diff, 'no_change', 0 FROM forecasts
  UNION ALL SELECT f.asset, f.next_diff, 'last_change', d.price_diff FROM forecasts f JOIN deltas d USING (asset, date)
)
SELECT asset, method, count(*) AS n_days, avg(abs(guess - next_diff)) AS mae, sqrt(avg((guess - next_diff) ** 2)) AS rmse,
       avg(CASE WHEN sign(round(guess, 9)) = sign(next_diff) THEN 1.0 ELSE 0.0 END) AS direction_share
FROM guesses GROUP BY asset, method

-- Per asset and calendar day: the market price, else the day's last trade, else the day before's price.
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
), closes AS (
  SELECT asset, CAST(ts AS DATE) AS date, arg_max(price, (ts, tick_id)) AS tick_close
  FROM price_ticks WHERE price > 0 GROUP BY 1, 2
), days AS (
  SELECT asset, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM prices GROUP BY asset
), found AS (
  SELECT d.asset, d.date, p.price AS market_price, c.tick_close
  FROM days d LEFT JOIN prices p USING (asset, date) LEFT JOIN closes c USING (asset, date)
), filled AS (
  SELECT *, last_value(coalesce(market_price, tick_close) IGNORE NULLS) OVER (PARTITION BY asset ORDER BY date) AS price,
         CASE WHEN market_price IS NOT NULL THEN 'market' WHEN tick_close IS NOT NULL THEN 'ticks' ELSE 'carried' END AS source
  FROM found
)
SELECT asset, date, market_price, tick_close, price, source, price - lag(price) OVER (PARTITION BY asset ORDER BY date) AS price_diff
FROM filled

-- Close-to-close change per asset over days with ticks.
WITH t AS (
  SELECT DISTINCT tick_id, asset, ts AT TIME ZONE 'UTC' AS ts, price FROM price_ticks WHERE price > 0
), d AS (
  SELECT asset, CAST(ts AS DATE) AS date, arg_max(price, (ts, tick_id)) AS close FROM t GROUP BY 1, 2
)
SELECT asset, date, close, close - lag(close) OVER (PARTITION BY asset ORDER BY date) AS price_diff FROM d

-- Daily open, high, low, close, volume and count per asset from distinct valid ticks (UTC days).
WITH t AS (
  SELECT DISTINCT tick_id, asset, ts AT TIME ZONE 'UTC' AS ts, price, volume FROM price_ticks WHERE price > 0
)
SELECT asset, CAST(ts AS DATE) AS date,
       arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, tick_id)) AS close, sum(volume) AS volume, CAST(count(*) AS BIGINT) AS n_ticks
FROM t GROUP BY 1, 2

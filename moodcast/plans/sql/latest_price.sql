-- Each asset's valid tick with the largest (ts, tick_id).
SELECT asset, arg_max(ts AT TIME ZONE 'UTC', (ts, tick_id)) AS ts, arg_max(price, (ts, tick_id)) AS price,
       max_by(tick_id, (ts, tick_id)) AS tick_id
FROM price_ticks WHERE price > 0
GROUP BY asset

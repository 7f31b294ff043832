-- One row per trade id with a positive price.
SELECT DISTINCT tick_id, asset, ts AT TIME ZONE 'UTC' AS ts, price, volume, venue
FROM price_ticks WHERE price > 0

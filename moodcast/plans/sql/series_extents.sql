-- Per asset: date range, price range and largest exchange volume over rows with a readable date.
WITH r AS (
  SELECT asset, try_cast(replace(date, '/', '-') AS DATE) AS d, price, exchange_volume
  FROM market_days
  WHERE regexp_full_match(replace(date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT asset, min(d) AS first_date, max(d) AS last_date, min(price) AS min_price, max(price) AS max_price,
       max(exchange_volume) AS max_exchange_volume
FROM r WHERE d IS NOT NULL
GROUP BY asset

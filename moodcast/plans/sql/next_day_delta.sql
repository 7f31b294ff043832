-- Per asset and day: the next present day's price minus today's.
WITH days AS (
  SELECT asset, try_cast(replace(date, '/', '-') AS DATE) AS d, price
  FROM market_days
  WHERE regexp_full_match(replace(date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), prices AS (
  SELECT asset, d AS date, max(price) AS price
  FROM days WHERE d IS NOT NULL AND price IS NOT NULL
  GROUP BY 1, 2
)
SELECT asset, date, price, lead(price) OVER (PARTITION BY asset ORDER BY date) - price AS next_diff
FROM prices

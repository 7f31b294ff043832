-- Every market row with its date normalised ('/' read as '-') and a corrupt flag.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(replace(date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_cast(replace(date, '/', '-') AS DATE) END AS d
  FROM market_days
)
SELECT asset, d AS date, tx_volume, tx_count, market_cap, price, exchange_volume, generated_coins, fees,
       d IS NULL AS corrupt
FROM r

-- Tracked English posts numbered in landing order into batches of 500; only the last batch is incomplete.
WITH t AS (
  SELECT id, min(received_at) AS first_landing
  FROM post_events
  WHERE regexp_matches(lower(replace(text, 'İ', 'i' || chr(775))), '(^|[^a-z0-9_])bitcoin($|[^a-z0-9_])') AND lang = 'en'
  GROUP BY id
), k AS (
  SELECT id, row_number() OVER (ORDER BY first_landing, id) AS k, count(*) OVER () AS total FROM t
)
SELECT id, CAST((k - 1) // 500 AS BIGINT) AS batch_no, CAST(k - ((k - 1) // 500) * 500 AS INTEGER) AS position,
       (k - 1) // 500 < total // 500 AS complete
FROM k

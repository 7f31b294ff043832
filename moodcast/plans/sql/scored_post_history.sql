-- Good labelled lines: time before the first '||', score after the last, text between.
WITH split AS (
  SELECT line_no,
         regexp_matches(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$') AS ok,
         regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 1) AS t,
         regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 2) AS body,
         regexp_replace(regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 3), '^\s+|\s+$', '', 'g') AS s
  FROM scored_lines
), parsed AS (
  SELECT line_no, body, ok,
         CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?')
              THEN try_strptime(substr(t, 1, 10) || ' ' || substr(t, 12, 8), '%Y-%m-%d %H:%M:%S')
                   + to_microseconds(CAST(coalesce(nullif(rpad(substr(regexp_extract(t, '\.([0-9]+)', 1), 1, 6), 6, '0'), '000000'), '0') AS BIGINT))
         END AS ts,
         CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(s AS DOUBLE) END AS score
  FROM split
)
SELECT line_no, ts, CAST(ts AS DATE) AS date, body AS text, score
FROM parsed
WHERE ok AND ts IS NOT NULL AND score IS NOT NULL AND isfinite(score)

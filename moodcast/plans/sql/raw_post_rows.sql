-- Raw lines split at the first and last '||' into author, text and time.
WITH split AS (
  SELECT line_no,
         regexp_matches(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$') AS ok,
         regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 1) AS u,
         regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 2) AS body,
         regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 3) AS t
  FROM raw_post_lines
), parsed AS (
  SELECT line_no, ok, u, body,
         CASE WHEN ok AND regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?')
              THEN try_strptime(substr(t, 1, 10) || ' ' || substr(t, 12, 8), '%Y-%m-%d %H:%M:%S')
                   + to_microseconds(CAST(coalesce(nullif(rpad(substr(regexp_extract(t, '\.([0-9]+)', 1), 1, 6), 6, '0'), '000000'), '0') AS BIGINT))
         END AS ts
  FROM split
)
SELECT line_no, CASE WHEN ok THEN u END AS "user", CASE WHEN ok THEN body END AS text, ts,
       (NOT ok) OR ts IS NULL AS corrupt
FROM parsed

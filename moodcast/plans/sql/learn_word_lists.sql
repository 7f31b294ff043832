-- Words whose lines' mean score lies three standard errors or more from the mean of all lines.
WITH lists AS (
  SELECT list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) FILTER (WHERE list = 'stop') AS stop,
         list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) FILTER (WHERE list = 'positive') AS pos,
         list(DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g'))) FILTER (WHERE list = 'negative') AS neg
  FROM word_lists
), split AS (
  SELECT line_no,
         regexp_matches(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$') AS ok,
         regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 1) AS t,
         regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 2) AS body,
         regexp_replace(regexp_extract(line, '(?s)^(.*?)\|\|(.*)\|\|(.*)$', 3), '^\s+|\s+$', '', 'g') AS s
  FROM scored_lines
), parsed AS (
  SELECT line_no, body, ok,
         CAST(CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?')
              THEN try_strptime(substr(t, 1, 10) || ' ' || substr(t, 12, 8), '%Y-%m-%d %H:%M:%S') END AS DATE) AS date,
         CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(s AS DOUBLE) END AS score
  FROM split
), good AS (
  SELECT line_no, date, body AS text, score FROM parsed
  WHERE ok AND date IS NOT NULL AND score IS NOT NULL AND isfinite(score)
), tokens AS (
  SELECT line_no, score, unnest(list_distinct(list_filter(list_transform(string_split(replace(text, 'İ', 'i' || chr(775)), ' '), lambda w: lower(w)),
                     lambda w: regexp_full_match(w, '[a-z]+') AND NOT list_contains(coalesce(stop, []), w)))) AS word FROM good, lists
), overall AS (
  SELECT avg(score) AS m, stddev_pop(score) AS s FROM good
), words AS (
  SELECT word, count(*) AS n_lines, avg(score) AS mean_score FROM tokens GROUP BY word HAVING count(*) >= 10
), tested AS (
  SELECT word, n_lines, mean_score, (mean_score - m) / (s / sqrt(n_lines)) AS z FROM words, overall WHERE s > 0
)
SELECT word, CASE WHEN z > 0 THEN 'positive' ELSE 'negative' END AS list, n_lines, mean_score, z FROM tested WHERE abs(z) >= 3

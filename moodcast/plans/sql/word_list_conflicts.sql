-- Words whose list membership changes scores: in both mood lists, or a mood word also in a stop list.
WITH w AS (
  SELECT DISTINCT list, lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word
  FROM word_lists WHERE lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) <> ''
), m AS (
  SELECT word, bool_or(list = 'positive') AS pos, bool_or(list = 'negative') AS neg,
         bool_or(list = 'stop') AS stop, bool_or(list = 'stop_nb') AS stop_nb
  FROM w GROUP BY word
)
SELECT word, 'both' AS kind FROM m WHERE pos AND neg
UNION ALL SELECT word, 'stop_hides' FROM m WHERE (pos OR neg) AND stop
UNION ALL SELECT word, 'nb_stop_hides' FROM m WHERE (pos OR neg) AND stop_nb

-- Word lists trimmed, lower-cased, without empty or repeated words.
SELECT DISTINCT list, lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word
FROM word_lists
WHERE lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) <> ''

-- Distinct English posts naming 'bitcoin' as a whole word, any case.
SELECT id, arg_min_null(lang, (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time))) AS lang, arg_min_null(text, (received_at, coalesce(created_at, time) IS NULL, text IS NULL, text, coalesce(created_at, time))) AS text
FROM post_events
WHERE regexp_matches(lower(replace(text, 'İ', 'i' || chr(775))), '(^|[^a-z0-9_])bitcoin($|[^a-z0-9_])') AND lang = 'en'
GROUP BY id

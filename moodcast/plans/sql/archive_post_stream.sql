-- Every landed event naming 'bitcoin' as a whole word, any language, unchanged.
SELECT id, created_at, time, text, lang, "user", received_at AT TIME ZONE 'UTC' AS received_at
FROM post_events WHERE regexp_matches(lower(replace(text, 'İ', 'i' || chr(775))), '(^|[^a-z0-9_])bitcoin($|[^a-z0-9_])')

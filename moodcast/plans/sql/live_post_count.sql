-- Tracked English landings, repeats counted.
SELECT CAST(count(*) AS BIGINT) AS n_posts FROM post_events WHERE regexp_matches(lower(replace(text, 'İ', 'i' || chr(775))), '(^|[^a-z0-9_])bitcoin($|[^a-z0-9_])') AND lang = 'en'

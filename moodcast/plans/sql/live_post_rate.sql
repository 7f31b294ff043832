-- Landed rows and tracked English rows per minute of landing time.
SELECT date_trunc('minute', received_at AT TIME ZONE 'UTC') AS window_start, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE regexp_matches(lower(replace(text, 'İ', 'i' || chr(775))), '(^|[^a-z0-9_])bitcoin($|[^a-z0-9_])') AND lang = 'en') AS BIGINT) AS n_tracked
FROM post_events GROUP BY 1

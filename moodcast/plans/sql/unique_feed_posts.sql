-- Per post id: first landing and number of landings.
SELECT id, min(received_at) AT TIME ZONE 'UTC' AS first_received_at, CAST(count(*) AS BIGINT) AS n_landings
FROM post_events GROUP BY id

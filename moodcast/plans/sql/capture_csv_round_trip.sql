-- Captured rows read back from their CSV files equal the captured rows.
SELECT batch_no, created_at, text, user_id_str, user_name, user_location, user_followers_count FROM capture_rows

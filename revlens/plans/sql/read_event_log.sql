-- Landed event lines.
SELECT event_id, account_id, user_email, event_name, event_ts, session_id, source_file, ingest_seq FROM product_usage_events

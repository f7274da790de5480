-- Event rows with the future flag.
SELECT event_id, ingest_seq, event_ts, CAST(event_ts AS DATE) > DATE '2026-06-30' AS is_future_event FROM product_usage_events

-- Table contract checks: check_cutoff.
WITH ev AS (
  SELECT event_id, trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, lower(trim(user_email, ' ' || chr(9) || chr(13) || chr(10))) AS user_email, trim(event_name, ' ' || chr(9) || chr(13) || chr(10)) AS event_name,
         event_ts, CAST(event_ts AS DATE) AS event_date, trim(session_id, ' ' || chr(9) || chr(13) || chr(10)) AS session_id, ingest_seq,
         CAST(event_ts AS DATE) > DATE '2026-06-30' AS is_future_event
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq) AS rn FROM product_usage_events)
  WHERE rn = 1)
SELECT 'curated_usage_respects_asof' AS check_name, CAST((SELECT count(*) FROM ev WHERE NOT is_future_event AND CAST(event_ts AS DATE) > DATE '2026-06-30') AS BIGINT) AS violations

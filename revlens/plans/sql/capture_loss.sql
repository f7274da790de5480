-- Events lost in the incident window.
WITH ev AS (
  SELECT event_id, trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, lower(trim(user_email, ' ' || chr(9) || chr(13) || chr(10))) AS user_email, trim(event_name, ' ' || chr(9) || chr(13) || chr(10)) AS event_name,
         event_ts, CAST(event_ts AS DATE) AS event_date, trim(session_id, ' ' || chr(9) || chr(13) || chr(10)) AS session_id, ingest_seq,
         CAST(event_ts AS DATE) > DATE '2026-06-30' AS is_future_event
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq) AS rn FROM product_usage_events)
  WHERE rn = 1),
evc AS (SELECT * FROM ev WHERE NOT is_future_event),
d AS (SELECT event_date, count(*) AS events FROM evc GROUP BY event_date),
s AS (SELECT avg(events) FILTER (WHERE event_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-09') AS pre,
             avg(events) FILTER (WHERE event_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-31') AS inc,
             avg(events) FILTER (WHERE event_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-09') AS post,
             count(*) FILTER (WHERE event_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-31') AS days,
             coalesce(sum(events) FILTER (WHERE event_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-31'), 0) AS total FROM d)
SELECT pre AS pre_daily_events, inc AS incident_daily_events, post AS post_daily_events, days AS incident_days, CAST(total AS BIGINT) AS incident_events,
       (pre + post) / 2 * days AS expected_events, (1 - total / nullif((pre + post) / 2 * days, 0)) * 100 AS capture_loss_pct,
       (pre + post) / 2 * days - total AS missing_events FROM s

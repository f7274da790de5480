-- Incident loss by event name and region.
WITH acc0 AS (
  SELECT trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, trim(account_name, ' ' || chr(9) || chr(13) || chr(10)) AS account_name, lower(trim(domain, ' ' || chr(9) || chr(13) || chr(10))) AS domain,
         nullif(trim(region, ' ' || chr(9) || chr(13) || chr(10)), '') AS region, nullif(trim(segment, ' ' || chr(9) || chr(13) || chr(10)), '') AS segment, nullif(trim(industry, ' ' || chr(9) || chr(13) || chr(10)), '') AS industry,
         nullif(trim(owner_user_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS owner_user_id, created_at, coalesce(lower(trim(is_deleted, ' ' || chr(9) || chr(13) || chr(10))) = 'true', false) AS is_deleted,
         nullif(trim(parent_account_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS parent_account_id, nullif(trim(billing_currency, ' ' || chr(9) || chr(13) || chr(10)), '') AS billing_currency
  FROM crm_accounts),
ev AS (
  SELECT event_id, trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, lower(trim(user_email, ' ' || chr(9) || chr(13) || chr(10))) AS user_email, trim(event_name, ' ' || chr(9) || chr(13) || chr(10)) AS event_name,
         event_ts, CAST(event_ts AS DATE) AS event_date, trim(session_id, ' ' || chr(9) || chr(13) || chr(10)) AS session_id, ingest_seq,
         CAST(event_ts AS DATE) > DATE '2026-06-30' AS is_future_event
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq) AS rn FROM product_usage_events)
  WHERE rn = 1),
evc AS (SELECT * FROM ev WHERE NOT is_future_event),
e AS (SELECT v.event_date, v.event_name, r.region FROM evc v LEFT JOIN (SELECT account_id, min(region) AS region FROM acc0 GROUP BY account_id) r ON r.account_id = v.account_id),
g AS (SELECT 'event_name' AS dimension, event_name AS value, event_date FROM e UNION ALL SELECT 'region', region, event_date FROM e),
d AS (SELECT dimension, value, event_date, count(*) AS events FROM g GROUP BY dimension, value, event_date),
s AS (SELECT dimension, value,
             avg(events) FILTER (WHERE event_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-09') AS pre,
             avg(events) FILTER (WHERE event_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-09') AS post,
             count(*) FILTER (WHERE event_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-31') AS days,
             coalesce(sum(events) FILTER (WHERE event_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-31'), 0) AS total
      FROM d GROUP BY dimension, value)
SELECT dimension, value, pre AS pre_daily_events, post AS post_daily_events, CAST(total AS BIGINT) AS incident_events,
       (pre + post) / 2 * days AS expected_events,
       (1 - total / nullif((pre + post) / 2 * days, 0)) * 100 AS capture_loss_pct FROM s

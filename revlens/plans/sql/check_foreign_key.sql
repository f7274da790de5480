-- Table contract checks: check_foreign_key.
WITH acc0 AS (
  SELECT trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, trim(account_name, ' ' || chr(9) || chr(13) || chr(10)) AS account_name, lower(trim(domain, ' ' || chr(9) || chr(13) || chr(10))) AS domain,
         nullif(trim(region, ' ' || chr(9) || chr(13) || chr(10)), '') AS region, nullif(trim(segment, ' ' || chr(9) || chr(13) || chr(10)), '') AS segment, nullif(trim(industry, ' ' || chr(9) || chr(13) || chr(10)), '') AS industry,
         nullif(trim(owner_user_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS owner_user_id, created_at, coalesce(lower(trim(is_deleted, ' ' || chr(9) || chr(13) || chr(10))) = 'true', false) AS is_deleted,
         nullif(trim(parent_account_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS parent_account_id, nullif(trim(billing_currency, ' ' || chr(9) || chr(13) || chr(10)), '') AS billing_currency
  FROM crm_accounts),
usr AS (
  SELECT trim(user_id, ' ' || chr(9) || chr(13) || chr(10)) AS user_id, trim(full_name, ' ' || chr(9) || chr(13) || chr(10)) AS full_name, lower(trim(email, ' ' || chr(9) || chr(13) || chr(10))) AS email, trim(role, ' ' || chr(9) || chr(13) || chr(10)) AS role,
         nullif(trim(manager_user_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS manager_user_id, nullif(trim(region, ' ' || chr(9) || chr(13) || chr(10)), '') AS region, nullif(trim(team, ' ' || chr(9) || chr(13) || chr(10)), '') AS team, hire_date,
         coalesce(lower(trim(is_active, ' ' || chr(9) || chr(13) || chr(10))) = 'true', false) AS is_active
  FROM crm_users),
opp AS (
  SELECT trim(opportunity_id, ' ' || chr(9) || chr(13) || chr(10)) AS opportunity_id, trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, trim(opportunity_name, ' ' || chr(9) || chr(13) || chr(10)) AS opportunity_name,
         trim(owner_user_id, ' ' || chr(9) || chr(13) || chr(10)) AS owner_user_id, trim(opportunity_type, ' ' || chr(9) || chr(13) || chr(10)) AS opportunity_type, amount, trim(currency, ' ' || chr(9) || chr(13) || chr(10)) AS currency,
         created_date, close_date, trim(stage_name, ' ' || chr(9) || chr(13) || chr(10)) AS stage_name, coalesce(lower(trim(is_closed, ' ' || chr(9) || chr(13) || chr(10))) = 'true', false) AS is_closed, coalesce(lower(trim(is_won, ' ' || chr(9) || chr(13) || chr(10))) = 'true', false) AS is_won,
         trim(forecast_category, ' ' || chr(9) || chr(13) || chr(10)) AS forecast_category, nullif(trim(lead_source, ' ' || chr(9) || chr(13) || chr(10)), '') AS lead_source,
         coalesce(amount > 0, false) AS is_monetary_valid
  FROM crm_opportunities),
hist AS (
  SELECT trim(history_id, ' ' || chr(9) || chr(13) || chr(10)) AS history_id, trim(opportunity_id, ' ' || chr(9) || chr(13) || chr(10)) AS opportunity_id, nullif(trim(from_stage, ' ' || chr(9) || chr(13) || chr(10)), '') AS from_stage,
         trim(to_stage, ' ' || chr(9) || chr(13) || chr(10)) AS to_stage, changed_at, trim(changed_by_user_id, ' ' || chr(9) || chr(13) || chr(10)) AS changed_by_user_id
  FROM crm_opportunity_stage_history),
subs AS (
  SELECT trim(subscription_id, ' ' || chr(9) || chr(13) || chr(10)) AS subscription_id, trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, nullif(trim(source_opportunity_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS source_opportunity_id,
         trim(product_name, ' ' || chr(9) || chr(13) || chr(10)) AS product_name, arr, trim(currency, ' ' || chr(9) || chr(13) || chr(10)) AS currency, term_start_date, term_end_date,
         trim(billing_frequency, ' ' || chr(9) || chr(13) || chr(10)) AS billing_frequency, trim(status, ' ' || chr(9) || chr(13) || chr(10)) AS status,
         nullif(trim(replaced_by_subscription_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS replaced_by_subscription_id
  FROM billing_subscriptions),
ev AS (
  SELECT event_id, trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, lower(trim(user_email, ' ' || chr(9) || chr(13) || chr(10))) AS user_email, trim(event_name, ' ' || chr(9) || chr(13) || chr(10)) AS event_name,
         event_ts, CAST(event_ts AS DATE) AS event_date, trim(session_id, ' ' || chr(9) || chr(13) || chr(10)) AS session_id, ingest_seq,
         CAST(event_ts AS DATE) > DATE '2026-06-30' AS is_future_event
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq) AS rn FROM product_usage_events)
  WHERE rn = 1),
heads AS (
  SELECT extract_id, request, status, page, error, results,
         CASE WHEN status <> 200 OR error IS NOT NULL THEN retry_url
              WHEN next_cursor IS NOT NULL THEN next_cursor || '.json' END AS next_request
  FROM cs_health_pages),
chain AS (
  WITH RECURSIVE walk(extract_id, chain_position, request, status, next_request) AS (
    SELECT extract_id, 1, request, status, next_request FROM heads WHERE request = extract_id || '/cursor_001.json'
    UNION ALL
    SELECT w.extract_id, w.chain_position + 1, h.request, h.status, h.next_request
    FROM walk w JOIN heads h ON h.extract_id = w.extract_id AND h.request = w.next_request
    WHERE w.chain_position < 1000)
  SELECT * FROM walk),
items AS (
  SELECT c.extract_id, c.chain_position, CAST(u.i - 1 AS INTEGER) AS item_index, h.request AS source_request, h.page AS source_page,
         h.results[u.i].snapshot_id AS snapshot_id, h.results[u.i].account_id AS account_id,
         h.results[u.i].snapshot_month AS snapshot_month, h.results[u.i].health_score AS health_score,
         h.results[u.i].csm_user_id AS csm_user_id, h.results[u.i].renewal_risk AS renewal_risk,
         h.results[u.i].open_tickets AS open_tickets
  FROM chain c JOIN heads h ON h.extract_id = c.extract_id AND h.request = c.request
  CROSS JOIN LATERAL (SELECT unnest(range(1, len(h.results) + 1)) AS i) u
  WHERE h.status = 200 AND h.error IS NULL),
health AS (
  SELECT trim(snapshot_id, ' ' || chr(9) || chr(13) || chr(10)) AS snapshot_id, trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, snapshot_month, health_score,
         trim(csm_user_id, ' ' || chr(9) || chr(13) || chr(10)) AS csm_user_id, trim(renewal_risk, ' ' || chr(9) || chr(13) || chr(10)) AS renewal_risk, open_tickets, source_page, source_request
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY extract_id, chain_position, item_index) AS rn FROM items)
  WHERE rn = 1)
SELECT 'opportunity_account_fk' AS check_name, CAST((SELECT count(*) FROM opp o WHERE o.account_id IS NULL OR NOT EXISTS (SELECT 1 FROM acc0 a WHERE a.account_id = o.account_id)) AS BIGINT) AS violations
UNION ALL SELECT 'subscription_account_fk' AS check_name, CAST((SELECT count(*) FROM subs s WHERE s.account_id IS NULL OR NOT EXISTS (SELECT 1 FROM acc0 a WHERE a.account_id = s.account_id)) AS BIGINT) AS violations
UNION ALL SELECT 'history_opportunity_fk' AS check_name, CAST((SELECT count(*) FROM hist h WHERE h.opportunity_id IS NULL OR NOT EXISTS (SELECT 1 FROM opp o WHERE o.opportunity_id = h.opportunity_id)) AS BIGINT) AS violations
UNION ALL SELECT 'usage_account_fk' AS check_name, CAST((SELECT count(*) FROM ev e WHERE e.account_id IS NULL OR NOT EXISTS (SELECT 1 FROM acc0 a WHERE a.account_id = e.account_id)) AS BIGINT) AS violations
UNION ALL SELECT 'cs_account_fk' AS check_name, CAST((SELECT count(*) FROM health c WHERE c.account_id IS NULL OR NOT EXISTS (SELECT 1 FROM acc0 a WHERE a.account_id = c.account_id)) AS BIGINT) AS violations
UNION ALL SELECT 'cs_csm_fk' AS check_name, CAST((SELECT count(*) FROM health c WHERE c.csm_user_id IS NULL OR NOT EXISTS (SELECT 1 FROM usr u WHERE u.user_id = c.csm_user_id)) AS BIGINT) AS violations
UNION ALL SELECT 'replacement_fk' AS check_name, CAST((SELECT count(*) FROM subs s WHERE s.replaced_by_subscription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subs r WHERE r.subscription_id = s.replaced_by_subscription_id)) AS BIGINT) AS violations

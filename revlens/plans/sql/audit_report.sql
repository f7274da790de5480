-- The audit report with handling and owner.
WITH acc0 AS (
  SELECT trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, trim(account_name, ' ' || chr(9) || chr(13) || chr(10)) AS account_name, lower(trim(domain, ' ' || chr(9) || chr(13) || chr(10))) AS domain,
         nullif(trim(region, ' ' || chr(9) || chr(13) || chr(10)), '') AS region, nullif(trim(segment, ' ' || chr(9) || chr(13) || chr(10)), '') AS segment, nullif(trim(industry, ' ' || chr(9) || chr(13) || chr(10)), '') AS industry,
         nullif(trim(owner_user_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS owner_user_id, created_at, coalesce(lower(trim(is_deleted, ' ' || chr(9) || chr(13) || chr(10))) = 'true', false) AS is_deleted,
         nullif(trim(parent_account_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS parent_account_id, nullif(trim(billing_currency, ' ' || chr(9) || chr(13) || chr(10)), '') AS billing_currency
  FROM crm_accounts),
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
  WHERE rn = 1),
audits AS (
  SELECT 'nonpositive_amount' AS issue, 'HIGH' AS severity, (SELECT count(*) FROM crm_opportunities WHERE amount <= 0) AS affected_rows
  UNION ALL SELECT 'close_before_create', 'HIGH', (SELECT count(*) FROM crm_opportunities WHERE close_date < created_date)
  UNION ALL SELECT 'replaced_terms', 'HIGH', (SELECT count(*) FROM billing_subscriptions WHERE nullif(trim(replaced_by_subscription_id, ' ' || chr(9) || chr(13) || chr(10)), '') IS NOT NULL)
  UNION ALL SELECT 'future_active_successors', 'MEDIUM', (SELECT count(*) FROM subs c WHERE c.status = 'Active' AND c.term_start_date > DATE '2026-06-30'
         AND EXISTS (SELECT 1 FROM subs o WHERE o.replaced_by_subscription_id = c.subscription_id AND o.subscription_id <> c.subscription_id))
  UNION ALL SELECT 'duplicate_events', 'MEDIUM', (SELECT count(*) - count(DISTINCT event_id) FROM product_usage_events)
  UNION ALL SELECT 'future_events', 'HIGH', (SELECT count(DISTINCT event_id) FROM product_usage_events WHERE CAST(event_ts AS DATE) > DATE '2026-06-30')
  UNION ALL SELECT 'duplicate_snapshots', 'MEDIUM', (SELECT count(*) FROM (SELECT snapshot_id FROM items WHERE snapshot_id IS NOT NULL GROUP BY snapshot_id HAVING count(*) > 1))
  UNION ALL SELECT 'rate_limits', 'MEDIUM', (SELECT count(*) FROM chain WHERE status = 429)
  UNION ALL SELECT 'missing_region', 'LOW', (SELECT count(*) FROM acc0 WHERE region IS NULL)
  UNION ALL SELECT 'missing_segment', 'LOW', (SELECT count(*) FROM acc0 WHERE segment IS NULL)
  UNION ALL SELECT 'shared_domains', 'MEDIUM', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM crm_accounts GROUP BY lower(trim(domain, ' ' || chr(9) || chr(13) || chr(10))) HAVING count(*) > 1))
  UNION ALL SELECT 'missing_history', 'LOW', (SELECT count(*) FROM opp o WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.opportunity_id = o.opportunity_id))
  UNION ALL SELECT 'future_transitions', 'MEDIUM', (SELECT count(*) FROM hist WHERE CAST(changed_at AS DATE) > DATE '2026-06-30')
  UNION ALL SELECT 'currency_mismatch', 'MEDIUM', (SELECT count(*) FROM opp o JOIN acc0 a ON a.account_id = o.account_id WHERE o.currency <> a.billing_currency)
  UNION ALL SELECT 'health_coverage', 'LOW', (SELECT count(*) FROM (SELECT account_id FROM health GROUP BY account_id HAVING count(DISTINCT snapshot_month) < 12)))
SELECT CASE a.severity WHEN 'HIGH' THEN 4 WHEN 'MEDIUM' THEN 3 ELSE 2 END AS severity_rank, a.severity, a.issue,
       CAST(a.affected_rows AS BIGINT) AS affected_rows, m.handling, m.escalate
FROM audits a JOIN (SELECT 'nonpositive_amount' AS issue, 'kept, flagged invalid; excluded from bookings and pipeline value' AS handling, 'Sales operations' AS escalate UNION ALL SELECT 'close_before_create' AS issue, 'close date repaired from the first closing move where one exists' AS handling, 'Sales operations' AS escalate UNION ALL SELECT 'replaced_terms' AS issue, 'terms clipped at their successor''s start' AS handling, 'Billing' AS escalate UNION ALL SELECT 'future_active_successors' AS issue, 'not active until their start date; status ignored' AS handling, 'Billing' AS escalate UNION ALL SELECT 'duplicate_events' AS issue, 'first received delivery kept per event id' AS handling, 'Data engineering' AS escalate UNION ALL SELECT 'future_events' AS issue, 'flagged and excluded from usage metrics' AS handling, 'Data engineering' AS escalate UNION ALL SELECT 'duplicate_snapshots' AS issue, 'first received snapshot kept per id' AS handling, 'Customer success operations' AS escalate UNION ALL SELECT 'rate_limits' AS issue, 'retried; only the retried response is loaded' AS handling, 'Data engineering' AS escalate UNION ALL SELECT 'missing_region' AS issue, 'kept as NULL' AS handling, 'Sales operations' AS escalate UNION ALL SELECT 'missing_segment' AS issue, 'kept as NULL' AS handling, 'Sales operations' AS escalate UNION ALL SELECT 'shared_domains' AS issue, 'kept as separate accounts, never merged by domain' AS handling, 'Sales operations' AS escalate UNION ALL SELECT 'missing_history' AS issue, 'stage falls back to the CRM stage or Discovery' AS handling, 'Sales operations' AS escalate UNION ALL SELECT 'future_transitions' AS issue, 'ignored for stage as of the cut-off' AS handling, 'Sales operations' AS escalate UNION ALL SELECT 'currency_mismatch' AS issue, 'converted in the deal''s own currency' AS handling, 'Sales operations' AS escalate UNION ALL SELECT 'health_coverage' AS issue, 'months without a snapshot stay absent' AS handling, 'Customer success operations' AS escalate) m ON m.issue = a.issue ORDER BY severity_rank DESC, a.issue

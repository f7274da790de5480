-- Open growth deals on each forecast snapshot date.
WITH acc0 AS (
  SELECT trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, trim(account_name, ' ' || chr(9) || chr(13) || chr(10)) AS account_name, lower(trim(domain, ' ' || chr(9) || chr(13) || chr(10))) AS domain,
         nullif(trim(region, ' ' || chr(9) || chr(13) || chr(10)), '') AS region, nullif(trim(segment, ' ' || chr(9) || chr(13) || chr(10)), '') AS segment, nullif(trim(industry, ' ' || chr(9) || chr(13) || chr(10)), '') AS industry,
         nullif(trim(owner_user_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS owner_user_id, created_at, coalesce(lower(trim(is_deleted, ' ' || chr(9) || chr(13) || chr(10))) = 'true', false) AS is_deleted,
         nullif(trim(parent_account_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS parent_account_id, nullif(trim(billing_currency, ' ' || chr(9) || chr(13) || chr(10)), '') AS billing_currency
  FROM crm_accounts),
accw AS (
  SELECT *, NOT is_deleted AND NOT is_internal_test AS is_commercial_account
  FROM (SELECT *, (coalesce(domain IN ('example.test', 'corp.example.com'), false)
                   OR coalesce(regexp_matches(lower(account_name), '(^|[^\pL\pN_])test($|[^\pL\pN_])|(^|[^\pL\pN_])demo($|[^\pL\pN_])|do not use|internal'), false)) AS is_internal_test
        FROM acc0)),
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
fsnap AS (
  WITH dts(snapshot_date, split) AS (VALUES (DATE '2024-06-30', 'train'), (DATE '2024-09-30', 'train'), (DATE '2024-12-31', 'train'),
         (DATE '2025-03-31', 'train'), (DATE '2025-06-30', 'train'), (DATE '2025-09-30', 'train'), (DATE '2025-12-31', 'train'),
         (DATE '2026-03-31', 'holdout'), (DATE '2026-06-30', 'current')),
  firstc AS (SELECT opportunity_id, changed_at AS first_close_at
             FROM (SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY changed_at, history_id) AS rn
                   FROM hist WHERE to_stage IN ('5-Closed Won', '6-Closed Lost')) WHERE rn = 1),
  d AS (SELECT o.*, f.first_close_at,
               CASE WHEN o.close_date < o.created_date AND f.first_close_at IS NOT NULL THEN CAST(f.first_close_at AS DATE)
                    ELSE o.close_date END AS resolved_close_date
        FROM opp o LEFT JOIN firstc f ON f.opportunity_id = o.opportunity_id
        WHERE o.opportunity_type IN ('New Business', 'Expansion') AND o.amount > 0
          AND o.account_id IN (SELECT account_id FROM accw WHERE is_commercial_account))
  SELECT t.snapshot_date, t.split, d.*
  FROM d JOIN dts t ON d.created_date <= t.snapshot_date
   AND (NOT d.is_closed OR coalesce(d.first_close_at, CAST(d.resolved_close_date AS TIMESTAMP)) > CAST(t.snapshot_date AS TIMESTAMP)))
SELECT snapshot_date, split, opportunity_id, account_id, opportunity_type, lead_source, amount, currency FROM fsnap

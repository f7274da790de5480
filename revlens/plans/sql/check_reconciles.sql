-- Table contract checks: check_reconciles.
WITH acc0 AS (
  SELECT trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, trim(account_name, ' ' || chr(9) || chr(13) || chr(10)) AS account_name, lower(trim(domain, ' ' || chr(9) || chr(13) || chr(10))) AS domain,
         nullif(trim(region, ' ' || chr(9) || chr(13) || chr(10)), '') AS region, nullif(trim(segment, ' ' || chr(9) || chr(13) || chr(10)), '') AS segment, nullif(trim(industry, ' ' || chr(9) || chr(13) || chr(10)), '') AS industry,
         nullif(trim(owner_user_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS owner_user_id, created_at, coalesce(lower(trim(is_deleted, ' ' || chr(9) || chr(13) || chr(10))) = 'true', false) AS is_deleted,
         nullif(trim(parent_account_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS parent_account_id, nullif(trim(billing_currency, ' ' || chr(9) || chr(13) || chr(10)), '') AS billing_currency
  FROM crm_accounts),
subs AS (
  SELECT trim(subscription_id, ' ' || chr(9) || chr(13) || chr(10)) AS subscription_id, trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, nullif(trim(source_opportunity_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS source_opportunity_id,
         trim(product_name, ' ' || chr(9) || chr(13) || chr(10)) AS product_name, arr, trim(currency, ' ' || chr(9) || chr(13) || chr(10)) AS currency, term_start_date, term_end_date,
         trim(billing_frequency, ' ' || chr(9) || chr(13) || chr(10)) AS billing_frequency, trim(status, ' ' || chr(9) || chr(13) || chr(10)) AS status,
         nullif(trim(replaced_by_subscription_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS replaced_by_subscription_id
  FROM billing_subscriptions),
terms AS (
  SELECT s.subscription_id, s.account_id, s.product_name, s.arr, s.currency, s.term_start_date, s.term_end_date, s.status,
         s.replaced_by_subscription_id, n.replacement_start_date,
         CASE WHEN s.term_end_date IS NULL THEN NULL
              WHEN n.replacement_start_date < s.term_end_date THEN n.replacement_start_date
              ELSE s.term_end_date END AS effective_end_date
  FROM subs s
  LEFT JOIN (SELECT subscription_id, min(term_start_date) AS replacement_start_date FROM subs GROUP BY subscription_id) n
    ON n.subscription_id = s.replaced_by_subscription_id),
fx AS (SELECT rate_date, trim(currency, ' ' || chr(9) || chr(13) || chr(10)) AS currency, rate_to_usd FROM fx_rates_daily),
fxu AS (SELECT currency, rate_date, max(rate_to_usd) AS rate_to_usd FROM fx GROUP BY currency, rate_date),
hier AS (
  WITH RECURSIVE h(account_id, root_account_id, hierarchy_depth, path_ids) AS (
    SELECT account_id, account_id, 0, [account_id] FROM acc0 WHERE parent_account_id IS NULL
    UNION ALL
    SELECT c.account_id, h.root_account_id, h.hierarchy_depth + 1, list_append(h.path_ids, c.account_id)
    FROM h JOIN acc0 c ON c.parent_account_id = h.account_id
    WHERE NOT list_contains(h.path_ids, c.account_id))
  SELECT account_id, root_account_id, CAST(hierarchy_depth AS INTEGER) AS hierarchy_depth,
         array_to_string(path_ids, ' > ') AS hierarchy_path, path_ids FROM h)
SELECT 'hierarchy_resolves_every_account' AS check_name, CAST((SELECT (SELECT count(*) FROM acc0) - (SELECT count(*) FROM hier)) AS BIGINT) AS violations
UNION ALL SELECT 'headline_customer_count_matches_arr_accounts' AS check_name, CAST((SELECT abs((SELECT count(DISTINCT t.account_id) FROM terms t JOIN fxu r ON r.currency = t.currency AND r.rate_date = DATE '2026-06-30'
   WHERE t.term_start_date <= DATE '2026-06-30' AND DATE '2026-06-30' < t.effective_end_date) - (SELECT count(DISTINCT account_id) FROM terms
   WHERE term_start_date <= DATE '2026-06-30' AND DATE '2026-06-30' < effective_end_date))) AS BIGINT) AS violations

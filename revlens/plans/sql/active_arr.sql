-- Total ARR and customers on the cut-off.
WITH subs AS (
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
fxu AS (SELECT currency, rate_date, max(rate_to_usd) AS rate_to_usd FROM fx GROUP BY currency, rate_date)
SELECT DATE '2026-06-30' AS as_of, sum(t.arr * r.rate_to_usd) AS active_arr_usd, count(DISTINCT t.account_id) AS active_accounts FROM terms t JOIN fxu r ON r.currency = t.currency AND r.rate_date = DATE '2026-06-30' WHERE t.term_start_date <= DATE '2026-06-30' AND DATE '2026-06-30' < t.effective_end_date

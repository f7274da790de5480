-- Cleaned subscription terms.
WITH subs AS (
  SELECT trim(subscription_id, ' ' || chr(9) || chr(13) || chr(10)) AS subscription_id, trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, nullif(trim(source_opportunity_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS source_opportunity_id,
         trim(product_name, ' ' || chr(9) || chr(13) || chr(10)) AS product_name, arr, trim(currency, ' ' || chr(9) || chr(13) || chr(10)) AS currency, term_start_date, term_end_date,
         trim(billing_frequency, ' ' || chr(9) || chr(13) || chr(10)) AS billing_frequency, trim(status, ' ' || chr(9) || chr(13) || chr(10)) AS status,
         nullif(trim(replaced_by_subscription_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS replaced_by_subscription_id
  FROM billing_subscriptions)
SELECT * FROM subs

-- Deal amounts at the cut-off rate.
WITH opp AS (
  SELECT trim(opportunity_id, ' ' || chr(9) || chr(13) || chr(10)) AS opportunity_id, trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, trim(opportunity_name, ' ' || chr(9) || chr(13) || chr(10)) AS opportunity_name,
         trim(owner_user_id, ' ' || chr(9) || chr(13) || chr(10)) AS owner_user_id, trim(opportunity_type, ' ' || chr(9) || chr(13) || chr(10)) AS opportunity_type, amount, trim(currency, ' ' || chr(9) || chr(13) || chr(10)) AS currency,
         created_date, close_date, trim(stage_name, ' ' || chr(9) || chr(13) || chr(10)) AS stage_name, coalesce(lower(trim(is_closed, ' ' || chr(9) || chr(13) || chr(10))) = 'true', false) AS is_closed, coalesce(lower(trim(is_won, ' ' || chr(9) || chr(13) || chr(10))) = 'true', false) AS is_won,
         trim(forecast_category, ' ' || chr(9) || chr(13) || chr(10)) AS forecast_category, nullif(trim(lead_source, ' ' || chr(9) || chr(13) || chr(10)), '') AS lead_source,
         coalesce(amount > 0, false) AS is_monetary_valid
  FROM crm_opportunities),
fx AS (SELECT rate_date, trim(currency, ' ' || chr(9) || chr(13) || chr(10)) AS currency, rate_to_usd FROM fx_rates_daily),
fxu AS (SELECT currency, rate_date, max(rate_to_usd) AS rate_to_usd FROM fx GROUP BY currency, rate_date)
SELECT o.opportunity_id, o.currency, o.amount, CASE WHEN o.is_monetary_valid THEN o.amount * r.rate_to_usd END AS amount_usd_asof FROM opp o LEFT JOIN (SELECT * FROM fxu WHERE rate_date = DATE '2026-06-30') r ON r.currency = o.currency

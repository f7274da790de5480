-- Table contract checks: check_outcome_flags.
WITH opp AS (
  SELECT trim(opportunity_id, ' ' || chr(9) || chr(13) || chr(10)) AS opportunity_id, trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, trim(opportunity_name, ' ' || chr(9) || chr(13) || chr(10)) AS opportunity_name,
         trim(owner_user_id, ' ' || chr(9) || chr(13) || chr(10)) AS owner_user_id, trim(opportunity_type, ' ' || chr(9) || chr(13) || chr(10)) AS opportunity_type, amount, trim(currency, ' ' || chr(9) || chr(13) || chr(10)) AS currency,
         created_date, close_date, trim(stage_name, ' ' || chr(9) || chr(13) || chr(10)) AS stage_name, coalesce(lower(trim(is_closed, ' ' || chr(9) || chr(13) || chr(10))) = 'true', false) AS is_closed, coalesce(lower(trim(is_won, ' ' || chr(9) || chr(13) || chr(10))) = 'true', false) AS is_won,
         trim(forecast_category, ' ' || chr(9) || chr(13) || chr(10)) AS forecast_category, nullif(trim(lead_source, ' ' || chr(9) || chr(13) || chr(10)), '') AS lead_source,
         coalesce(amount > 0, false) AS is_monetary_valid
  FROM crm_opportunities)
SELECT 'closed_won_flag_stage_consistency' AS check_name, CAST((SELECT count(*) FROM opp WHERE is_won AND (NOT is_closed OR stage_name IS NULL OR stage_name <> '5-Closed Won')) AS BIGINT) AS violations
UNION ALL SELECT 'closed_lost_flag_stage_consistency' AS check_name, CAST((SELECT count(*) FROM opp WHERE is_closed AND NOT is_won AND (stage_name IS NULL OR stage_name <> '6-Closed Lost')) AS BIGINT) AS violations

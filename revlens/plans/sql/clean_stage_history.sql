-- Cleaned stage transitions.
WITH hist AS (
  SELECT trim(history_id, ' ' || chr(9) || chr(13) || chr(10)) AS history_id, trim(opportunity_id, ' ' || chr(9) || chr(13) || chr(10)) AS opportunity_id, nullif(trim(from_stage, ' ' || chr(9) || chr(13) || chr(10)), '') AS from_stage,
         trim(to_stage, ' ' || chr(9) || chr(13) || chr(10)) AS to_stage, changed_at, trim(changed_by_user_id, ' ' || chr(9) || chr(13) || chr(10)) AS changed_by_user_id
  FROM crm_opportunity_stage_history)
SELECT * FROM hist

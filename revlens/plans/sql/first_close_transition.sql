-- First closing move per deal.
WITH hist AS (
  SELECT trim(history_id, ' ' || chr(9) || chr(13) || chr(10)) AS history_id, trim(opportunity_id, ' ' || chr(9) || chr(13) || chr(10)) AS opportunity_id, nullif(trim(from_stage, ' ' || chr(9) || chr(13) || chr(10)), '') AS from_stage,
         trim(to_stage, ' ' || chr(9) || chr(13) || chr(10)) AS to_stage, changed_at, trim(changed_by_user_id, ' ' || chr(9) || chr(13) || chr(10)) AS changed_by_user_id
  FROM crm_opportunity_stage_history),
fc AS (
  SELECT opportunity_id, to_stage AS first_close_stage, CAST(changed_at AS DATE) AS first_close_transition_date, changed_at AS first_close_at
  FROM (SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY changed_at, history_id) AS rn
        FROM hist WHERE to_stage IN ('5-Closed Won', '6-Closed Lost'))
  WHERE rn = 1)
SELECT * FROM fc

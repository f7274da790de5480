-- Cleaned employees.
WITH usr AS (
  SELECT trim(user_id, ' ' || chr(9) || chr(13) || chr(10)) AS user_id, trim(full_name, ' ' || chr(9) || chr(13) || chr(10)) AS full_name, lower(trim(email, ' ' || chr(9) || chr(13) || chr(10))) AS email, trim(role, ' ' || chr(9) || chr(13) || chr(10)) AS role,
         nullif(trim(manager_user_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS manager_user_id, nullif(trim(region, ' ' || chr(9) || chr(13) || chr(10)), '') AS region, nullif(trim(team, ' ' || chr(9) || chr(13) || chr(10)), '') AS team, hire_date,
         coalesce(lower(trim(is_active, ' ' || chr(9) || chr(13) || chr(10))) = 'true', false) AS is_active
  FROM crm_users)
SELECT * FROM usr

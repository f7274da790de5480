-- Placed accounts with root, depth and path.
WITH acc0 AS (
  SELECT trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, trim(account_name, ' ' || chr(9) || chr(13) || chr(10)) AS account_name, lower(trim(domain, ' ' || chr(9) || chr(13) || chr(10))) AS domain,
         nullif(trim(region, ' ' || chr(9) || chr(13) || chr(10)), '') AS region, nullif(trim(segment, ' ' || chr(9) || chr(13) || chr(10)), '') AS segment, nullif(trim(industry, ' ' || chr(9) || chr(13) || chr(10)), '') AS industry,
         nullif(trim(owner_user_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS owner_user_id, created_at, coalesce(lower(trim(is_deleted, ' ' || chr(9) || chr(13) || chr(10))) = 'true', false) AS is_deleted,
         nullif(trim(parent_account_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS parent_account_id, nullif(trim(billing_currency, ' ' || chr(9) || chr(13) || chr(10)), '') AS billing_currency
  FROM crm_accounts),
hier AS (
  WITH RECURSIVE h(account_id, root_account_id, hierarchy_depth, path_ids) AS (
    SELECT account_id, account_id, 0, [account_id] FROM acc0 WHERE parent_account_id IS NULL
    UNION ALL
    SELECT c.account_id, h.root_account_id, h.hierarchy_depth + 1, list_append(h.path_ids, c.account_id)
    FROM h JOIN acc0 c ON c.parent_account_id = h.account_id
    WHERE NOT list_contains(h.path_ids, c.account_id))
  SELECT account_id, root_account_id, CAST(hierarchy_depth AS INTEGER) AS hierarchy_depth,
         array_to_string(path_ids, ' > ') AS hierarchy_path, path_ids FROM h)
SELECT account_id, root_account_id, hierarchy_depth, hierarchy_path FROM hier

-- Every space's admin grants resolved to accounts.
WITH g AS (
  SELECT g.space_id, g.perm_id, g.perm_user_key, a.user_name, a.active
  FROM space_permissions g
  LEFT JOIN user_mapping m ON m.user_key = g.perm_user_key
  LEFT JOIN accounts a ON a.user_name = m.username AND a.app = 'wiki'
  WHERE g.perm_type = 'SETSPACEPERMISSIONS'
)
SELECT w.space_id, w.spacekey,
  list_sort(coalesce(list(g.user_name) FILTER (WHERE g.active = 'T'), [])) AS active_admins,
  list_sort(coalesce(list(g.user_name) FILTER (WHERE g.active = 'F'), [])) AS inactive_admins,
  count(*) FILTER (WHERE g.perm_user_key IS NOT NULL AND g.user_name IS NULL) AS unresolved,
  count(*) FILTER (WHERE g.space_id IS NOT NULL AND g.perm_user_key IS NULL) AS group_grants
FROM wiki_spaces w LEFT JOIN g ON g.space_id = w.space_id
GROUP BY w.space_id, w.spacekey

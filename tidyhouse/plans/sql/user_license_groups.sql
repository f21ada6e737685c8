-- License groups held by each code-host account.
WITH lic_groups AS (
  SELECT DISTINCT group_name FROM user_groups
  WHERE app = 'codehost' AND starts_with(group_name, ${license_prefix}) AND active = 'T'
), lic_mem AS (
  SELECT m.* FROM memberships m WHERE m.app = 'codehost' AND m.parent_name IN (SELECT group_name FROM lic_groups)
)
SELECT a.user_id, a.user_name, a.directory_id, a.active, list_sort(list(DISTINCT m.parent_name)) AS groups
FROM accounts a JOIN lic_mem m ON m.directory_id = a.directory_id AND m.lower_child_name = a.lower_user_name
WHERE a.app = 'codehost'
GROUP BY a.user_id, a.user_name, a.directory_id, a.active

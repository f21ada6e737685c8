-- Seats in use per product from accounts and memberships.
WITH lic_groups AS (
  SELECT DISTINCT group_name FROM user_groups
  WHERE app = 'codehost' AND starts_with(group_name, ${license_prefix}) AND active = 'T'
), lic_mem AS (
  SELECT m.* FROM memberships m WHERE m.app = 'codehost' AND m.parent_name IN (SELECT group_name FROM lic_groups)
),
c AS (
  SELECT 'codehost' AS product, a.lower_user_name FROM accounts a
  WHERE a.app = 'codehost' AND a.active = 'T' AND EXISTS (
    SELECT 1 FROM lic_mem m WHERE m.directory_id = a.directory_id AND m.lower_child_name = a.lower_user_name)
  UNION ALL
  SELECT m.parent_name, a.lower_user_name FROM accounts a JOIN memberships m
    ON m.app = 'tracker' AND a.app = 'tracker' AND m.directory_id = a.directory_id AND m.lower_child_name = a.lower_user_name
  WHERE a.active = 'T' AND m.parent_name IN ('tracker-software-users', 'tracker-desk-agents')
  UNION ALL
  SELECT 'wiki', lower_user_name FROM accounts WHERE app = 'wiki' AND active = 'T'
), p AS (SELECT unnest(['codehost', 'tracker-software-users', 'tracker-desk-agents', 'wiki']) AS product)
SELECT p.product, count(DISTINCT c.lower_user_name) AS seats FROM p LEFT JOIN c ON c.product = p.product GROUP BY p.product

-- Licensed seats per directory before and after revocations.
WITH logins AS (
  SELECT a.*, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(CAST(u.attr.value AS BIGINT)) AS login
  FROM accounts a, (SELECT unnest(a2.attributes) AS attr, a2.user_id AS uid FROM accounts a2) u
  WHERE u.uid = a.user_id AND u.attr.name = 'lastAuthenticationTimestamp'
    AND regexp_full_match(u.attr.value, '-?[0-9]{1,15}')
), lic_groups AS (
  SELECT DISTINCT group_name FROM user_groups
  WHERE app = 'codehost' AND starts_with(group_name, ${license_prefix}) AND active = 'T'
), lic_mem AS (
  SELECT m.* FROM memberships m WHERE m.app = 'codehost' AND m.parent_name IN (SELECT group_name FROM lic_groups)
),
lic AS (
  SELECT a.directory_id, a.lower_user_name, max(l.login) AS last_login FROM accounts a
  LEFT JOIN logins l ON l.user_id = a.user_id
  WHERE a.app = 'codehost' AND a.active = 'T' AND EXISTS (
    SELECT 1 FROM lic_mem m WHERE m.directory_id = a.directory_id AND m.lower_child_name = a.lower_user_name)
  GROUP BY a.directory_id, a.lower_user_name
), util AS (
  SELECT directory_id, count(*) AS licensed,
    count(*) FILTER (WHERE last_login >= ${as_of} - INTERVAL (${login_idle_days}) DAY) AS recent,
    count(*) FILTER (WHERE last_login < ${as_of} - INTERVAL (${login_idle_days}) DAY) AS idle,
    count(*) FILTER (WHERE last_login IS NULL) AS never
  FROM lic GROUP BY directory_id
), inactive AS (
  SELECT l.directory_id, l.user_name, l.display_name, l.login AS last_login, list_sort(list(m.parent_name)) AS group_names
  FROM logins l JOIN lic_mem m ON m.directory_id = l.directory_id AND m.lower_child_name = l.lower_user_name
  WHERE l.app = 'codehost' AND l.active = 'T' 
    AND l.login < ${as_of} - INTERVAL (${login_idle_days}) DAY
  GROUP BY l.directory_id, l.user_name, l.display_name, l.login
),
rev AS (SELECT directory_id, count(DISTINCT user_name) AS revoked FROM inactive GROUP BY directory_id)
SELECT u.directory_id, u.licensed AS licensed_now, coalesce(r.revoked, 0) AS revoked,
       u.licensed - coalesce(r.revoked, 0) AS licensed_after
FROM util u LEFT JOIN rev r ON r.directory_id = u.directory_id

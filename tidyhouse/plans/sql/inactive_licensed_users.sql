-- Active license holders of one directory idle for the login age.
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
), inactive AS (
  SELECT l.directory_id, l.user_name, l.display_name, l.login AS last_login, list_sort(list(m.parent_name)) AS group_names
  FROM logins l JOIN lic_mem m ON m.directory_id = l.directory_id AND m.lower_child_name = l.lower_user_name
  WHERE l.app = 'codehost' AND l.active = 'T' AND l.directory_id = ${directory_id}
    AND l.login < ${as_of} - INTERVAL (${login_idle_days}) DAY
  GROUP BY l.directory_id, l.user_name, l.display_name, l.login
)
SELECT user_name, display_name, last_login, group_names FROM inactive

-- Everything each person is expected to answer in one run.
SELECT DISTINCT * FROM (
  SELECT lower(lead) AS person, 'project' AS kind, pkey AS item FROM (WITH last AS (
  SELECT project_id, max(updated) AS last_updated
  FROM issue_docs WHERE updated IS NOT NULL GROUP BY project_id
)
SELECT p.project_id, p.pkey, p.pname, p.lead, l.last_updated
FROM tracker_projects p JOIN last l ON l.project_id = p.project_id
WHERE p.pname IS NOT NULL AND NOT starts_with(p.pname, '[Archived]')
  AND l.last_updated < ${as_of} - INTERVAL (${project_idle_days}) DAY) WHERE lead IS NOT NULL
  UNION ALL SELECT lower(lead), 'project', pkey FROM (SELECT p.project_id, p.pkey, p.pname, p.lead
FROM tracker_projects p
WHERE p.pname IS NOT NULL AND NOT starts_with(p.pname, '[Archived]')
  AND EXISTS (
    SELECT 1 FROM audit_log a
    WHERE a.summary = 'Project created' AND a.object_id = CAST(p.project_id AS VARCHAR)
      AND a.created < ${as_of} - INTERVAL (${project_idle_days}) DAY)
  AND NOT EXISTS (SELECT 1 FROM issue_docs i WHERE i.project_id = p.project_id)) WHERE lead IS NOT NULL
  UNION ALL SELECT lower(usernames[1]), 'space', spacekey FROM (WITH idle AS (
  SELECT w.space_id, w.spacekey, w.spacename FROM wiki_spaces w
  WHERE w.status IS NOT NULL AND w.status <> 'ARCHIVED' AND w.spacename IS NOT NULL
    AND (SELECT max(lastmoddate) FROM space_content c WHERE c.space_id = w.space_id)
        < ${as_of} - INTERVAL (${space_idle_days}) DAY
), admins AS (
  SELECT g.space_id, a.user_name, a.active
  FROM space_permissions g
  JOIN user_mapping m ON m.user_key = g.perm_user_key
  JOIN accounts a ON a.user_name = m.username AND a.app = 'wiki'
  WHERE g.perm_type = 'SETSPACEPERMISSIONS'
)
SELECT i.space_id, i.spacekey, i.spacename, list_sort(list(a.user_name)) AS usernames
FROM idle i JOIN admins a ON a.space_id = i.space_id AND a.active = 'T'

GROUP BY i.space_id, i.spacekey, i.spacename)
  UNION ALL SELECT lower(user_name), 'license', group_name FROM (WITH logins AS (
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
SELECT DISTINCT user_name, unnest(group_names) AS group_name, 'remove_membership' AS action FROM inactive)
) WHERE person IS NOT NULL

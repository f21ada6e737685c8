-- Counts of candidates, actions and alerts of one run.
SELECT 'stale_projects' AS metric, count(*) AS value FROM (WITH last AS (
  SELECT project_id, max(updated) AS last_updated
  FROM issue_docs WHERE updated IS NOT NULL GROUP BY project_id
)
SELECT p.project_id, p.pkey, p.pname, p.lead, l.last_updated
FROM tracker_projects p JOIN last l ON l.project_id = p.project_id
WHERE p.pname IS NOT NULL AND NOT starts_with(p.pname, '[Archived]')
  AND l.last_updated < ${as_of} - INTERVAL (${project_idle_days}) DAY)
UNION ALL
SELECT 'empty_projects' AS metric, count(*) AS value FROM (SELECT p.project_id, p.pkey, p.pname, p.lead
FROM tracker_projects p
WHERE p.pname IS NOT NULL AND NOT starts_with(p.pname, '[Archived]')
  AND EXISTS (
    SELECT 1 FROM audit_log a
    WHERE a.summary = 'Project created' AND a.object_id = CAST(p.project_id AS VARCHAR)
      AND a.created < ${as_of} - INTERVAL (${project_idle_days}) DAY)
  AND NOT EXISTS (SELECT 1 FROM issue_docs i WHERE i.project_id = p.project_id))
UNION ALL
SELECT 'stale_spaces' AS metric, count(*) AS value FROM (WITH idle AS (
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
UNION ALL
SELECT 'orphaned_spaces' AS metric, count(*) AS value FROM (WITH idle AS (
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
FROM idle i JOIN admins a ON a.space_id = i.space_id AND a.active = 'F'

GROUP BY i.space_id, i.spacekey, i.spacename)
UNION ALL
SELECT 'fully_orphaned_spaces' AS metric, count(*) AS value FROM (WITH idle AS (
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
FROM idle i JOIN admins a ON a.space_id = i.space_id AND a.active = 'F'
WHERE NOT EXISTS (SELECT 1 FROM admins b WHERE b.space_id = i.space_id AND b.active = 'T')
GROUP BY i.space_id, i.spacekey, i.spacename)
UNION ALL
SELECT 'inactive_licensed_users' AS metric, count(*) AS value FROM (WITH logins AS (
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
SELECT user_name, display_name, last_login, group_names FROM inactive)
UNION ALL
SELECT 'revocations' AS metric, count(*) AS value FROM (WITH logins AS (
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
UNION ALL
SELECT 'expiry_alerts' AS metric, count(*) AS value FROM (WITH raw AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS jb, CASE WHEN regexp_matches(body, '(?i)<time(\s[^>]*)?/?>') THEN regexp_extract(body, '(?i)<time(\s[^>]*)?/?>', 0) END AS ttag,
    CASE WHEN json_valid(body) AND json_type(jb) = 'OBJECT' THEN json_extract_string(jb, '$$.expiryDateString') END AS js
  FROM snapshots WHERE kind IN ('codehost_license', 'tracker_license')
), txt AS (
  SELECT *, CASE WHEN kind = 'codehost_license' THEN CASE WHEN regexp_matches(ttag, '(?i)\stitle\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))')
    THEN regexp_extract(ttag, '(?i)\stitle\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 1)
      || regexp_extract(ttag, '(?i)\stitle\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 2)
      || regexp_extract(ttag, '(?i)\stitle\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 3) END ELSE js END AS t FROM raw
), dated AS (
  SELECT *, CASE
    WHEN kind = 'codehost_license' THEN
      CASE WHEN regexp_full_match(array_to_string(string_split(t, ' ')[1:3], ' '), '[0-9]{1,2} [A-Za-z]+ [0-9]{4}')
        THEN CAST(try_strptime(array_to_string(string_split(t, ' ')[1:3], ' '), '%d %B %Y') AS DATE) END
    ELSE CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
      CAST(try_strptime(
        CAST(CASE WHEN CAST(string_split(t, '/')[3] AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(string_split(t, '/')[3] AS INTEGER) AS VARCHAR)
        || '-' || string_split(t, '/')[1] || '-' || string_split(t, '/')[2], '%Y-%m-%d') AS DATE) END
  END AS d FROM txt
), days AS (
  SELECT snapshot_id, instance, captured_at, kind, CASE WHEN http_status = 200 THEN d END AS expiry,
    CAST(date_diff('day', CAST(timezone('UTC', captured_at) AS DATE), CASE WHEN http_status = 200 THEN d END) AS INTEGER) AS days_left
  FROM dated
), lat AS (
  SELECT instance, kind, arg_max(expiry, (captured_at, snapshot_id)) AS expiry FROM days
  WHERE expiry IS NOT NULL AND captured_at <= ${as_of} GROUP BY instance, kind
), esum AS (
  SELECT instance,
    max(expiry) FILTER (WHERE kind = 'codehost_license') AS codehost_expiry,
    max(expiry) FILTER (WHERE kind = 'tracker_license') AS tracker_expiry
  FROM lat GROUP BY instance
), summary AS (
  SELECT instance, codehost_expiry, tracker_expiry,
    CAST(date_diff('day', CAST(timezone('UTC', ${as_of}) AS DATE), codehost_expiry) AS INTEGER) AS codehost_days,
    CAST(date_diff('day', CAST(timezone('UTC', ${as_of}) AS DATE), tracker_expiry) AS INTEGER) AS tracker_days
  FROM esum
)
SELECT instance, tracker_days AS days_left, 'chat' AS transport,
  replace(${chat_expiry_template}, '{n}', CAST(tracker_days AS VARCHAR)) AS text
FROM summary WHERE tracker_days IS NOT NULL AND (list_contains(${milestones}, tracker_days) OR tracker_days <= ${alert_within}))
UNION ALL
SELECT 'tickets_to_create', count(*) FROM (SELECT action, text FROM (WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
), last AS (
  SELECT project_id, max(updated) AS last_updated FROM issue_docs WHERE updated IS NOT NULL GROUP BY project_id
), stale AS (
  SELECT p.project_id, p.pkey, p.pname, p.lead FROM tracker_projects p JOIN last l ON l.project_id = p.project_id
  WHERE p.pname IS NOT NULL AND NOT starts_with(p.pname, '[Archived]')
    AND l.last_updated < ${as_of} - INTERVAL (${project_idle_days}) DAY
), cand AS (SELECT * FROM stale),
m AS (
  SELECT c.*, trim(regexp_replace(lower(c.pname || ' Project Archive'), '\s+', ' ', 'g')) AS wanted,
    CASE WHEN c.lead IS NULL THEN ${reminder_text} ELSE ${reminder_text} || ' [~' || c.lead || ']' END AS reminder
  FROM cand c
), f AS (
  SELECT m.*, (SELECT arg_min(t.issue_id, t.issue_id) FROM tickets t WHERE t.norm = m.wanted) AS tid FROM m
), s AS (
  SELECT f.*, t.key AS ticket_key,
    len(list_filter(t.comments, lambda x: x.body = f.reminder)) AS n,
    len(list_filter(t.transitions, lambda x: x.name = ${close_transition})) > 0 AS closable
  FROM f LEFT JOIN tickets t ON t.issue_id = f.tid
), steps AS (
  SELECT pkey AS target, 1 AS seq, 'create_ticket' AS action, NULL AS ticket_key, lead AS assignee,
         pname || ' Project Archive' AS text, ${project_ticket_detail} || ' ' || pname || ' ' || ${browse_url} || pkey AS detail
  FROM s WHERE tid IS NULL
  UNION ALL SELECT pkey, 1, 'add_comment', ticket_key, NULL, reminder, NULL FROM s WHERE tid IS NOT NULL AND n < ${max_reminders}
  UNION ALL SELECT pkey, 1, 'archive_project', ticket_key, NULL, '[Archived] - ' || pname || ' ', ${archive_scheme}
  FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders}
  UNION ALL SELECT pkey, 2, 'add_comment', ticket_key, NULL, ${closing_text}, NULL FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders} AND closable
  UNION ALL SELECT pkey, 3, 'close_ticket', ticket_key, NULL, NULL, ${close_transition_id} FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders} AND closable
)
SELECT target, CAST(seq AS INTEGER) AS seq, action, CAST(ticket_key AS VARCHAR) AS ticket_key,
       CAST(assignee AS VARCHAR) AS assignee, CAST(text AS VARCHAR) AS text, CAST(detail AS VARCHAR) AS detail
FROM steps) UNION ALL SELECT action, text FROM (WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
), empty AS (
  SELECT p.project_id, p.pkey, p.pname, p.lead FROM tracker_projects p
  WHERE p.pname IS NOT NULL AND NOT starts_with(p.pname, '[Archived]')
    AND EXISTS (SELECT 1 FROM audit_log a WHERE a.summary = 'Project created'
                AND a.object_id = CAST(p.project_id AS VARCHAR)
                AND a.created < ${as_of} - INTERVAL (${project_idle_days}) DAY)
    AND NOT EXISTS (SELECT 1 FROM issue_docs i WHERE i.project_id = p.project_id)
), cand AS (SELECT * FROM empty),
m AS (
  SELECT c.*, trim(regexp_replace(lower(c.pname || ' Project Archive'), '\s+', ' ', 'g')) AS wanted,
    CASE WHEN c.lead IS NULL THEN ${reminder_text} ELSE ${reminder_text} || ' [~' || c.lead || ']' END AS reminder
  FROM cand c
), f AS (
  SELECT m.*, (SELECT arg_min(t.issue_id, t.issue_id) FROM tickets t WHERE t.norm = m.wanted) AS tid FROM m
), s AS (
  SELECT f.*, t.key AS ticket_key,
    len(list_filter(t.comments, lambda x: x.body = f.reminder)) AS n,
    len(list_filter(t.transitions, lambda x: x.name = ${close_transition})) > 0 AS closable
  FROM f LEFT JOIN tickets t ON t.issue_id = f.tid
), steps AS (
  SELECT pkey AS target, 1 AS seq, 'create_ticket' AS action, NULL AS ticket_key, lead AS assignee,
         pname || ' Project Archive' AS text, ${project_ticket_detail} || ' ' || pname || ' ' || ${browse_url} || pkey AS detail
  FROM s WHERE tid IS NULL
  UNION ALL SELECT pkey, 1, 'add_comment', ticket_key, NULL, reminder, NULL FROM s WHERE tid IS NOT NULL AND n < ${max_reminders}
  UNION ALL SELECT pkey, 1, 'archive_project', ticket_key, NULL, '[Archived] - ' || pname || ' ', ${archive_scheme}
  FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders}
  UNION ALL SELECT pkey, 2, 'add_comment', ticket_key, NULL, ${closing_text}, NULL FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders} AND closable
  UNION ALL SELECT pkey, 3, 'close_ticket', ticket_key, NULL, NULL, ${close_transition_id} FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders} AND closable
)
SELECT target, CAST(seq AS INTEGER) AS seq, action, CAST(ticket_key AS VARCHAR) AS ticket_key,
       CAST(assignee AS VARCHAR) AS assignee, CAST(text AS VARCHAR) AS text, CAST(detail AS VARCHAR) AS detail
FROM steps) UNION ALL SELECT action, text FROM (WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
), stale_sp AS (
  SELECT w.space_id, w.spacekey, w.spacename, list_sort(list(a.user_name)) AS usernames
  FROM wiki_spaces w
  JOIN space_permissions g ON g.space_id = w.space_id AND g.perm_type = 'SETSPACEPERMISSIONS'
  JOIN user_mapping m ON m.user_key = g.perm_user_key
  JOIN accounts a ON a.user_name = m.username AND a.app = 'wiki' AND a.active = 'T'
  WHERE w.status IS NOT NULL AND w.status <> 'ARCHIVED' AND w.spacename IS NOT NULL
    AND (SELECT max(lastmoddate) FROM space_content c WHERE c.space_id = w.space_id)
        < ${as_of} - INTERVAL (${space_idle_days}) DAY
  GROUP BY w.space_id, w.spacekey, w.spacename
),
f AS (
  SELECT s.*, usernames[1] AS first_admin,
    (SELECT arg_min(t.key, t.issue_id) FROM tickets t
     WHERE t.norm = trim(regexp_replace(lower(s.spacename || ' Space Archive'), '\s+', ' ', 'g'))) AS ticket_key,
    ${wiki_url} || '/' || spacekey || '/' || replace(replace(url_encode(spacename), '%20', '+'), '~', '%7E') AS u
  FROM stale_sp s
)
SELECT spacekey AS target,
  CASE WHEN ticket_key IS NULL THEN 'create_ticket' ELSE 'add_comment' END AS action,
  ticket_key,
  CASE WHEN ticket_key IS NULL THEN first_admin END AS assignee,
  CASE WHEN ticket_key IS NULL THEN spacename || ' Space Archive' ELSE ${reminder_text} || ' [~' || first_admin || ']' END AS text,
  CASE WHEN ticket_key IS NULL THEN u END AS url,
  CASE WHEN ticket_key IS NULL THEN (CASE WHEN len(usernames) >= 2 THEN usernames ELSE []::VARCHAR[] END) END AS cc,
  CASE WHEN ticket_key IS NULL THEN ${space_ticket_detail} || ' ' || spacename || ' ' || u END AS description
FROM f) UNION ALL SELECT action, text FROM (WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
), orph_sp AS (
  SELECT w.space_id, w.spacekey, w.spacename, list_sort(list(a.user_name)) AS usernames
  FROM wiki_spaces w
  JOIN space_permissions g ON g.space_id = w.space_id AND g.perm_type = 'SETSPACEPERMISSIONS'
  JOIN user_mapping m ON m.user_key = g.perm_user_key
  JOIN accounts a ON a.user_name = m.username AND a.app = 'wiki' AND a.active = 'F'
  WHERE w.status IS NOT NULL AND w.status <> 'ARCHIVED' AND w.spacename IS NOT NULL
    AND (SELECT max(lastmoddate) FROM space_content c WHERE c.space_id = w.space_id)
        < ${as_of} - INTERVAL (${space_idle_days}) DAY
  GROUP BY w.space_id, w.spacekey, w.spacename
),
f AS (SELECT *, ${wiki_url} || '/' || spacekey || '/' || replace(replace(url_encode(spacename), '%20', '+'), '~', '%7E') AS u FROM orph_sp o
      WHERE NOT EXISTS (SELECT 1 FROM tickets t
        WHERE t.norm = trim(regexp_replace(lower(o.spacename || ' Space Archive'), '\s+', ' ', 'g'))))
SELECT spacekey AS target, 'create_ticket' AS action, ${orphan_assignee} AS assignee,
  spacename || ' Space Archive' AS text, u AS url, ${space_ticket_detail} || ' ' || spacename || ' ' || u AS description
FROM f)) WHERE action = 'create_ticket'
UNION ALL
SELECT 'reminders', count(*) FROM (SELECT action, text FROM (WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
), last AS (
  SELECT project_id, max(updated) AS last_updated FROM issue_docs WHERE updated IS NOT NULL GROUP BY project_id
), stale AS (
  SELECT p.project_id, p.pkey, p.pname, p.lead FROM tracker_projects p JOIN last l ON l.project_id = p.project_id
  WHERE p.pname IS NOT NULL AND NOT starts_with(p.pname, '[Archived]')
    AND l.last_updated < ${as_of} - INTERVAL (${project_idle_days}) DAY
), cand AS (SELECT * FROM stale),
m AS (
  SELECT c.*, trim(regexp_replace(lower(c.pname || ' Project Archive'), '\s+', ' ', 'g')) AS wanted,
    CASE WHEN c.lead IS NULL THEN ${reminder_text} ELSE ${reminder_text} || ' [~' || c.lead || ']' END AS reminder
  FROM cand c
), f AS (
  SELECT m.*, (SELECT arg_min(t.issue_id, t.issue_id) FROM tickets t WHERE t.norm = m.wanted) AS tid FROM m
), s AS (
  SELECT f.*, t.key AS ticket_key,
    len(list_filter(t.comments, lambda x: x.body = f.reminder)) AS n,
    len(list_filter(t.transitions, lambda x: x.name = ${close_transition})) > 0 AS closable
  FROM f LEFT JOIN tickets t ON t.issue_id = f.tid
), steps AS (
  SELECT pkey AS target, 1 AS seq, 'create_ticket' AS action, NULL AS ticket_key, lead AS assignee,
         pname || ' Project Archive' AS text, ${project_ticket_detail} || ' ' || pname || ' ' || ${browse_url} || pkey AS detail
  FROM s WHERE tid IS NULL
  UNION ALL SELECT pkey, 1, 'add_comment', ticket_key, NULL, reminder, NULL FROM s WHERE tid IS NOT NULL AND n < ${max_reminders}
  UNION ALL SELECT pkey, 1, 'archive_project', ticket_key, NULL, '[Archived] - ' || pname || ' ', ${archive_scheme}
  FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders}
  UNION ALL SELECT pkey, 2, 'add_comment', ticket_key, NULL, ${closing_text}, NULL FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders} AND closable
  UNION ALL SELECT pkey, 3, 'close_ticket', ticket_key, NULL, NULL, ${close_transition_id} FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders} AND closable
)
SELECT target, CAST(seq AS INTEGER) AS seq, action, CAST(ticket_key AS VARCHAR) AS ticket_key,
       CAST(assignee AS VARCHAR) AS assignee, CAST(text AS VARCHAR) AS text, CAST(detail AS VARCHAR) AS detail
FROM steps) UNION ALL SELECT action, text FROM (WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
), empty AS (
  SELECT p.project_id, p.pkey, p.pname, p.lead FROM tracker_projects p
  WHERE p.pname IS NOT NULL AND NOT starts_with(p.pname, '[Archived]')
    AND EXISTS (SELECT 1 FROM audit_log a WHERE a.summary = 'Project created'
                AND a.object_id = CAST(p.project_id AS VARCHAR)
                AND a.created < ${as_of} - INTERVAL (${project_idle_days}) DAY)
    AND NOT EXISTS (SELECT 1 FROM issue_docs i WHERE i.project_id = p.project_id)
), cand AS (SELECT * FROM empty),
m AS (
  SELECT c.*, trim(regexp_replace(lower(c.pname || ' Project Archive'), '\s+', ' ', 'g')) AS wanted,
    CASE WHEN c.lead IS NULL THEN ${reminder_text} ELSE ${reminder_text} || ' [~' || c.lead || ']' END AS reminder
  FROM cand c
), f AS (
  SELECT m.*, (SELECT arg_min(t.issue_id, t.issue_id) FROM tickets t WHERE t.norm = m.wanted) AS tid FROM m
), s AS (
  SELECT f.*, t.key AS ticket_key,
    len(list_filter(t.comments, lambda x: x.body = f.reminder)) AS n,
    len(list_filter(t.transitions, lambda x: x.name = ${close_transition})) > 0 AS closable
  FROM f LEFT JOIN tickets t ON t.issue_id = f.tid
), steps AS (
  SELECT pkey AS target, 1 AS seq, 'create_ticket' AS action, NULL AS ticket_key, lead AS assignee,
         pname || ' Project Archive' AS text, ${project_ticket_detail} || ' ' || pname || ' ' || ${browse_url} || pkey AS detail
  FROM s WHERE tid IS NULL
  UNION ALL SELECT pkey, 1, 'add_comment', ticket_key, NULL, reminder, NULL FROM s WHERE tid IS NOT NULL AND n < ${max_reminders}
  UNION ALL SELECT pkey, 1, 'archive_project', ticket_key, NULL, '[Archived] - ' || pname || ' ', ${archive_scheme}
  FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders}
  UNION ALL SELECT pkey, 2, 'add_comment', ticket_key, NULL, ${closing_text}, NULL FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders} AND closable
  UNION ALL SELECT pkey, 3, 'close_ticket', ticket_key, NULL, NULL, ${close_transition_id} FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders} AND closable
)
SELECT target, CAST(seq AS INTEGER) AS seq, action, CAST(ticket_key AS VARCHAR) AS ticket_key,
       CAST(assignee AS VARCHAR) AS assignee, CAST(text AS VARCHAR) AS text, CAST(detail AS VARCHAR) AS detail
FROM steps) UNION ALL SELECT action, text FROM (WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
), stale_sp AS (
  SELECT w.space_id, w.spacekey, w.spacename, list_sort(list(a.user_name)) AS usernames
  FROM wiki_spaces w
  JOIN space_permissions g ON g.space_id = w.space_id AND g.perm_type = 'SETSPACEPERMISSIONS'
  JOIN user_mapping m ON m.user_key = g.perm_user_key
  JOIN accounts a ON a.user_name = m.username AND a.app = 'wiki' AND a.active = 'T'
  WHERE w.status IS NOT NULL AND w.status <> 'ARCHIVED' AND w.spacename IS NOT NULL
    AND (SELECT max(lastmoddate) FROM space_content c WHERE c.space_id = w.space_id)
        < ${as_of} - INTERVAL (${space_idle_days}) DAY
  GROUP BY w.space_id, w.spacekey, w.spacename
),
f AS (
  SELECT s.*, usernames[1] AS first_admin,
    (SELECT arg_min(t.key, t.issue_id) FROM tickets t
     WHERE t.norm = trim(regexp_replace(lower(s.spacename || ' Space Archive'), '\s+', ' ', 'g'))) AS ticket_key,
    ${wiki_url} || '/' || spacekey || '/' || replace(replace(url_encode(spacename), '%20', '+'), '~', '%7E') AS u
  FROM stale_sp s
)
SELECT spacekey AS target,
  CASE WHEN ticket_key IS NULL THEN 'create_ticket' ELSE 'add_comment' END AS action,
  ticket_key,
  CASE WHEN ticket_key IS NULL THEN first_admin END AS assignee,
  CASE WHEN ticket_key IS NULL THEN spacename || ' Space Archive' ELSE ${reminder_text} || ' [~' || first_admin || ']' END AS text,
  CASE WHEN ticket_key IS NULL THEN u END AS url,
  CASE WHEN ticket_key IS NULL THEN (CASE WHEN len(usernames) >= 2 THEN usernames ELSE []::VARCHAR[] END) END AS cc,
  CASE WHEN ticket_key IS NULL THEN ${space_ticket_detail} || ' ' || spacename || ' ' || u END AS description
FROM f) UNION ALL SELECT action, text FROM (WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
), orph_sp AS (
  SELECT w.space_id, w.spacekey, w.spacename, list_sort(list(a.user_name)) AS usernames
  FROM wiki_spaces w
  JOIN space_permissions g ON g.space_id = w.space_id AND g.perm_type = 'SETSPACEPERMISSIONS'
  JOIN user_mapping m ON m.user_key = g.perm_user_key
  JOIN accounts a ON a.user_name = m.username AND a.app = 'wiki' AND a.active = 'F'
  WHERE w.status IS NOT NULL AND w.status <> 'ARCHIVED' AND w.spacename IS NOT NULL
    AND (SELECT max(lastmoddate) FROM space_content c WHERE c.space_id = w.space_id)
        < ${as_of} - INTERVAL (${space_idle_days}) DAY
  GROUP BY w.space_id, w.spacekey, w.spacename
),
f AS (SELECT *, ${wiki_url} || '/' || spacekey || '/' || replace(replace(url_encode(spacename), '%20', '+'), '~', '%7E') AS u FROM orph_sp o
      WHERE NOT EXISTS (SELECT 1 FROM tickets t
        WHERE t.norm = trim(regexp_replace(lower(o.spacename || ' Space Archive'), '\s+', ' ', 'g'))))
SELECT spacekey AS target, 'create_ticket' AS action, ${orphan_assignee} AS assignee,
  spacename || ' Space Archive' AS text, u AS url, ${space_ticket_detail} || ' ' || spacename || ' ' || u AS description
FROM f)) WHERE action = 'add_comment' AND starts_with(text, ${reminder_text})
UNION ALL
SELECT 'archives', count(*) FROM (SELECT action, text FROM (WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
), last AS (
  SELECT project_id, max(updated) AS last_updated FROM issue_docs WHERE updated IS NOT NULL GROUP BY project_id
), stale AS (
  SELECT p.project_id, p.pkey, p.pname, p.lead FROM tracker_projects p JOIN last l ON l.project_id = p.project_id
  WHERE p.pname IS NOT NULL AND NOT starts_with(p.pname, '[Archived]')
    AND l.last_updated < ${as_of} - INTERVAL (${project_idle_days}) DAY
), cand AS (SELECT * FROM stale),
m AS (
  SELECT c.*, trim(regexp_replace(lower(c.pname || ' Project Archive'), '\s+', ' ', 'g')) AS wanted,
    CASE WHEN c.lead IS NULL THEN ${reminder_text} ELSE ${reminder_text} || ' [~' || c.lead || ']' END AS reminder
  FROM cand c
), f AS (
  SELECT m.*, (SELECT arg_min(t.issue_id, t.issue_id) FROM tickets t WHERE t.norm = m.wanted) AS tid FROM m
), s AS (
  SELECT f.*, t.key AS ticket_key,
    len(list_filter(t.comments, lambda x: x.body = f.reminder)) AS n,
    len(list_filter(t.transitions, lambda x: x.name = ${close_transition})) > 0 AS closable
  FROM f LEFT JOIN tickets t ON t.issue_id = f.tid
), steps AS (
  SELECT pkey AS target, 1 AS seq, 'create_ticket' AS action, NULL AS ticket_key, lead AS assignee,
         pname || ' Project Archive' AS text, ${project_ticket_detail} || ' ' || pname || ' ' || ${browse_url} || pkey AS detail
  FROM s WHERE tid IS NULL
  UNION ALL SELECT pkey, 1, 'add_comment', ticket_key, NULL, reminder, NULL FROM s WHERE tid IS NOT NULL AND n < ${max_reminders}
  UNION ALL SELECT pkey, 1, 'archive_project', ticket_key, NULL, '[Archived] - ' || pname || ' ', ${archive_scheme}
  FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders}
  UNION ALL SELECT pkey, 2, 'add_comment', ticket_key, NULL, ${closing_text}, NULL FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders} AND closable
  UNION ALL SELECT pkey, 3, 'close_ticket', ticket_key, NULL, NULL, ${close_transition_id} FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders} AND closable
)
SELECT target, CAST(seq AS INTEGER) AS seq, action, CAST(ticket_key AS VARCHAR) AS ticket_key,
       CAST(assignee AS VARCHAR) AS assignee, CAST(text AS VARCHAR) AS text, CAST(detail AS VARCHAR) AS detail
FROM steps) UNION ALL SELECT action, text FROM (WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
), empty AS (
  SELECT p.project_id, p.pkey, p.pname, p.lead FROM tracker_projects p
  WHERE p.pname IS NOT NULL AND NOT starts_with(p.pname, '[Archived]')
    AND EXISTS (SELECT 1 FROM audit_log a WHERE a.summary = 'Project created'
                AND a.object_id = CAST(p.project_id AS VARCHAR)
                AND a.created < ${as_of} - INTERVAL (${project_idle_days}) DAY)
    AND NOT EXISTS (SELECT 1 FROM issue_docs i WHERE i.project_id = p.project_id)
), cand AS (SELECT * FROM empty),
m AS (
  SELECT c.*, trim(regexp_replace(lower(c.pname || ' Project Archive'), '\s+', ' ', 'g')) AS wanted,
    CASE WHEN c.lead IS NULL THEN ${reminder_text} ELSE ${reminder_text} || ' [~' || c.lead || ']' END AS reminder
  FROM cand c
), f AS (
  SELECT m.*, (SELECT arg_min(t.issue_id, t.issue_id) FROM tickets t WHERE t.norm = m.wanted) AS tid FROM m
), s AS (
  SELECT f.*, t.key AS ticket_key,
    len(list_filter(t.comments, lambda x: x.body = f.reminder)) AS n,
    len(list_filter(t.transitions, lambda x: x.name = ${close_transition})) > 0 AS closable
  FROM f LEFT JOIN tickets t ON t.issue_id = f.tid
), steps AS (
  SELECT pkey AS target, 1 AS seq, 'create_ticket' AS action, NULL AS ticket_key, lead AS assignee,
         pname || ' Project Archive' AS text, ${project_ticket_detail} || ' ' || pname || ' ' || ${browse_url} || pkey AS detail
  FROM s WHERE tid IS NULL
  UNION ALL SELECT pkey, 1, 'add_comment', ticket_key, NULL, reminder, NULL FROM s WHERE tid IS NOT NULL AND n < ${max_reminders}
  UNION ALL SELECT pkey, 1, 'archive_project', ticket_key, NULL, '[Archived] - ' || pname || ' ', ${archive_scheme}
  FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders}
  UNION ALL SELECT pkey, 2, 'add_comment', ticket_key, NULL, ${closing_text}, NULL FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders} AND closable
  UNION ALL SELECT pkey, 3, 'close_ticket', ticket_key, NULL, NULL, ${close_transition_id} FROM s WHERE tid IS NOT NULL AND n >= ${max_reminders} AND closable
)
SELECT target, CAST(seq AS INTEGER) AS seq, action, CAST(ticket_key AS VARCHAR) AS ticket_key,
       CAST(assignee AS VARCHAR) AS assignee, CAST(text AS VARCHAR) AS text, CAST(detail AS VARCHAR) AS detail
FROM steps) UNION ALL SELECT action, text FROM (WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
), stale_sp AS (
  SELECT w.space_id, w.spacekey, w.spacename, list_sort(list(a.user_name)) AS usernames
  FROM wiki_spaces w
  JOIN space_permissions g ON g.space_id = w.space_id AND g.perm_type = 'SETSPACEPERMISSIONS'
  JOIN user_mapping m ON m.user_key = g.perm_user_key
  JOIN accounts a ON a.user_name = m.username AND a.app = 'wiki' AND a.active = 'T'
  WHERE w.status IS NOT NULL AND w.status <> 'ARCHIVED' AND w.spacename IS NOT NULL
    AND (SELECT max(lastmoddate) FROM space_content c WHERE c.space_id = w.space_id)
        < ${as_of} - INTERVAL (${space_idle_days}) DAY
  GROUP BY w.space_id, w.spacekey, w.spacename
),
f AS (
  SELECT s.*, usernames[1] AS first_admin,
    (SELECT arg_min(t.key, t.issue_id) FROM tickets t
     WHERE t.norm = trim(regexp_replace(lower(s.spacename || ' Space Archive'), '\s+', ' ', 'g'))) AS ticket_key,
    ${wiki_url} || '/' || spacekey || '/' || replace(replace(url_encode(spacename), '%20', '+'), '~', '%7E') AS u
  FROM stale_sp s
)
SELECT spacekey AS target,
  CASE WHEN ticket_key IS NULL THEN 'create_ticket' ELSE 'add_comment' END AS action,
  ticket_key,
  CASE WHEN ticket_key IS NULL THEN first_admin END AS assignee,
  CASE WHEN ticket_key IS NULL THEN spacename || ' Space Archive' ELSE ${reminder_text} || ' [~' || first_admin || ']' END AS text,
  CASE WHEN ticket_key IS NULL THEN u END AS url,
  CASE WHEN ticket_key IS NULL THEN (CASE WHEN len(usernames) >= 2 THEN usernames ELSE []::VARCHAR[] END) END AS cc,
  CASE WHEN ticket_key IS NULL THEN ${space_ticket_detail} || ' ' || spacename || ' ' || u END AS description
FROM f) UNION ALL SELECT action, text FROM (WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
), orph_sp AS (
  SELECT w.space_id, w.spacekey, w.spacename, list_sort(list(a.user_name)) AS usernames
  FROM wiki_spaces w
  JOIN space_permissions g ON g.space_id = w.space_id AND g.perm_type = 'SETSPACEPERMISSIONS'
  JOIN user_mapping m ON m.user_key = g.perm_user_key
  JOIN accounts a ON a.user_name = m.username AND a.app = 'wiki' AND a.active = 'F'
  WHERE w.status IS NOT NULL AND w.status <> 'ARCHIVED' AND w.spacename IS NOT NULL
    AND (SELECT max(lastmoddate) FROM space_content c WHERE c.space_id = w.space_id)
        < ${as_of} - INTERVAL (${space_idle_days}) DAY
  GROUP BY w.space_id, w.spacekey, w.spacename
),
f AS (SELECT *, ${wiki_url} || '/' || spacekey || '/' || replace(replace(url_encode(spacename), '%20', '+'), '~', '%7E') AS u FROM orph_sp o
      WHERE NOT EXISTS (SELECT 1 FROM tickets t
        WHERE t.norm = trim(regexp_replace(lower(o.spacename || ' Space Archive'), '\s+', ' ', 'g'))))
SELECT spacekey AS target, 'create_ticket' AS action, ${orphan_assignee} AS assignee,
  spacename || ' Space Archive' AS text, u AS url, ${space_ticket_detail} || ' ' || spacename || ' ' || u AS description
FROM f)) WHERE action = 'archive_project'

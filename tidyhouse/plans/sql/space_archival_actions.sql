-- A reminder or a new archive ticket for each stale space.
WITH latest AS (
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
  CASE WHEN ticket_key IS NULL AND len(usernames) >= 2 THEN usernames ELSE []::VARCHAR[] END AS cc,
  CASE WHEN ticket_key IS NULL THEN ${space_ticket_detail} || ' ' || spacename || ' ' || u
    || CASE WHEN len(usernames) >= 2 THEN chr(10) || 'CC:[~' || array_to_string(usernames, '], [~') || ']' ELSE '' END END AS description
FROM f

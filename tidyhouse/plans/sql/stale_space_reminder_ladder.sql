-- The next archival steps of each stale space: ticket, three reminders, then archive and close.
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
    (SELECT arg_min({'key': t.key, 'comments': t.comments, 'transitions': t.transitions}, t.issue_id) FROM tickets t
     WHERE t.norm = trim(regexp_replace(lower(s.spacename || ' Space Archive'), '\s+', ' ', 'g'))) AS ticket,
    ${wiki_url} || '/' || spacekey || '/' || replace(replace(url_encode(spacename), '%20', '+'), '~', '%7E') AS u
  FROM stale_sp s
), state AS (
  SELECT *, ticket.key AS k, len(list_filter(ticket.comments,
      lambda c: regexp_full_match(c.body, 'Please, provide an update \[~[^\]]+\]'))) AS reminders,
    len(list_filter(ticket.transitions, lambda t: t.name = ${close_transition})) > 0 AS closable,
    ${space_ticket_detail} || ' ' || spacename || ' ' || u
      || CASE WHEN len(usernames) >= 2 THEN chr(10) || 'CC:[~' || array_to_string(usernames, '], [~') || ']' ELSE '' END AS description
  FROM f
), steps AS (
  SELECT space_id, spacekey, 1 AS seq, 'create_ticket' AS action, NULL AS k, first_admin AS assignee, spacename || ' Space Archive' AS text, description AS detail
  FROM state WHERE k IS NULL
  UNION ALL SELECT space_id, spacekey, 1, 'add_comment', k, NULL, 'Please, provide an update [~' || first_admin || ']', NULL
  FROM state WHERE k IS NOT NULL AND reminders < ${max_reminders}
  UNION ALL SELECT space_id, spacekey, 1, 'archive_space', k, NULL, 'ARCHIVED', NULL FROM state WHERE reminders >= ${max_reminders}
  UNION ALL SELECT space_id, spacekey, 2, 'add_comment', k, NULL, ${space_closing_text}, NULL
  FROM state WHERE reminders >= ${max_reminders} AND closable
  UNION ALL SELECT space_id, spacekey, 3, 'close_ticket', k, NULL, NULL, ${close_transition_id}
  FROM state WHERE reminders >= ${max_reminders} AND closable
)
SELECT space_id, spacekey AS target, CAST(seq AS INTEGER) AS seq, action, k AS ticket_key, assignee, text, detail FROM steps

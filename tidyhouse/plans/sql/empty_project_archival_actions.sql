-- Next archival steps of each empty project.
WITH latest AS (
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
FROM steps

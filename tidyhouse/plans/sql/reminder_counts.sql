-- Reminders to the current lead on each project's first open archive ticket.
WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
), cands AS (
  SELECT 'project' AS kind, project_id AS entity_id, pname || ' Project Archive' AS wanted_summary
  FROM tracker_projects WHERE pname IS NOT NULL AND NOT starts_with(pname, '[Archived]')
  UNION ALL
  SELECT 'space', space_id, spacename || ' Space Archive' FROM wiki_spaces
  WHERE spacename IS NOT NULL AND status IS NOT NULL AND status <> 'ARCHIVED'
), wanted AS (
  SELECT *, trim(regexp_replace(lower(wanted_summary), '\s+', ' ', 'g')) AS wanted FROM cands
),
first AS (
  SELECT w.entity_id AS project_id, arg_min(t.issue_id, t.issue_id) AS issue_id
  FROM wanted w JOIN tickets t ON t.norm = w.wanted WHERE w.kind = 'project' GROUP BY w.entity_id
), r AS (
  SELECT p.project_id, t.key AS ticket_key, t.comments,
    CASE WHEN p.lead IS NULL THEN 'Please, provide an update' ELSE 'Please, provide an update [~' || p.lead || ']' END AS reminder
  FROM first f JOIN tracker_projects p ON p.project_id = f.project_id JOIN tickets t ON t.issue_id = f.issue_id
)
SELECT project_id, ticket_key,
  CAST(len(list_filter(comments, lambda c: c.body = reminder)) AS BIGINT) AS reminders,
  CAST(len(comments) - len(list_filter(comments, lambda c: c.body = reminder)) AS BIGINT) AS other_comments
FROM r

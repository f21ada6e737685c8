-- Each unarchived project and space with its first open archive ticket.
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
)
SELECT w.kind, w.entity_id, arg_min(t.key, t.issue_id) AS ticket_key, count(*) AS matches
FROM wanted w JOIN tickets t ON t.norm = w.wanted
GROUP BY w.kind, w.entity_id

-- Unarchived projects and spaces, idle since their last archive ticket, all of whose archive tickets are done.
WITH latest AS (
  SELECT *, trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), entities AS (
  SELECT 'project' AS kind, project_id AS entity_id, pname AS name, pname || ' Project Archive' AS wanted,
    (SELECT max(updated) FROM issue_docs i WHERE i.project_id = p.project_id) AS last_activity
  FROM tracker_projects p WHERE pname IS NOT NULL AND NOT starts_with(pname, '[Archived]')
  UNION ALL
  SELECT 'space', space_id, spacename, spacename || ' Space Archive',
    (SELECT max(lastmoddate) FROM space_content c WHERE c.space_id = w.space_id)
  FROM wiki_spaces w WHERE spacename IS NOT NULL AND status IS NOT NULL AND status <> 'ARCHIVED'
), matched AS (
  SELECT kind, entity_id, name, last_activity, arg_max(key, issue_id) AS ticket_key, arg_max(created, issue_id) AS created,
    count(*) AS closed_tickets, bool_and(lower(status_category) = 'done') AS all_done
  FROM entities JOIN latest ON norm = trim(regexp_replace(lower(wanted), '\s+', ' ', 'g'))
  GROUP BY ALL
)
SELECT kind, entity_id, name, ticket_key, closed_tickets, last_activity FROM matched
WHERE all_done AND (last_activity IS NULL OR last_activity < created)

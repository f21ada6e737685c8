-- Unarchived projects created before the cutoff that have no issue at all.
SELECT p.project_id, p.pkey, p.pname, p.lead
FROM tracker_projects p
WHERE p.pname IS NOT NULL AND NOT starts_with(p.pname, '[Archived]')
  AND EXISTS (
    SELECT 1 FROM audit_log a
    WHERE a.summary = 'Project created' AND a.object_id = CAST(p.project_id AS VARCHAR)
      AND a.created < ${as_of} - INTERVAL (${project_idle_days}) DAY)
  AND NOT EXISTS (SELECT 1 FROM issue_docs i WHERE i.project_id = p.project_id)

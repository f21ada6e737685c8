-- Each project paired with each of its creation records.
SELECT p.project_id, p.pkey, a.audit_id, a.created
FROM tracker_projects p JOIN audit_log a
  ON a.object_id = CAST(p.project_id AS VARCHAR) AND a.summary = 'Project created'

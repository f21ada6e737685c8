-- Newest update, issue count and archive state of every project.
SELECT p.project_id, p.pkey, max(i.updated) AS last_updated,
       count(DISTINCT i.issue_id) AS issue_count,
       starts_with(p.pname, '[Archived]') AS archived
FROM tracker_projects p LEFT JOIN issue_docs i ON i.project_id = p.project_id
GROUP BY p.project_id, p.pkey, p.pname

-- Archived projects and spaces that changed within their idle period before the run.
SELECT 'project' AS kind, project_id AS entity_id, pname AS name, max(updated) AS last_activity, count(DISTINCT issue_id) AS changed
FROM tracker_projects JOIN issue_docs USING (project_id)
WHERE starts_with(pname, '[Archived]') AND updated >= ${as_of} - to_days(${project_idle_days})
GROUP BY ALL
UNION ALL
SELECT 'space', space_id, spacename, max(lastmoddate), count(DISTINCT content_id)
FROM wiki_spaces w JOIN space_content c USING (space_id)
WHERE w.status = 'ARCHIVED' AND lastmoddate >= ${as_of} - to_days(${space_idle_days})
GROUP BY ALL

-- The k stale projects idle longest.
WITH last AS (
  SELECT project_id, max(updated) AS last_updated
  FROM issue_docs WHERE updated IS NOT NULL GROUP BY project_id
), stale AS (
  SELECT p.project_id, p.pkey, p.pname, p.lead, l.last_updated
  FROM tracker_projects p JOIN last l ON l.project_id = p.project_id
  WHERE p.pname IS NOT NULL AND NOT starts_with(p.pname, '[Archived]')
    AND l.last_updated < ${as_of} - INTERVAL (${project_idle_days}) DAY
)
SELECT CAST(row_number() OVER (ORDER BY last_updated, project_id) AS INTEGER) AS rank,
       project_id, pkey, pname, lead, last_updated
FROM stale QUALIFY rank <= ${top_k}

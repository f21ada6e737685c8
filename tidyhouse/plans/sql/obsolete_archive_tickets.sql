-- Open archive tickets that no current candidate needs.
WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
), last AS (
  SELECT project_id, max(updated) AS last_updated FROM issue_docs WHERE updated IS NOT NULL GROUP BY project_id
), stale AS (
  SELECT p.project_id, p.pkey, p.pname, p.lead FROM tracker_projects p JOIN last l ON l.project_id = p.project_id
  WHERE p.pname IS NOT NULL AND NOT starts_with(p.pname, '[Archived]')
    AND l.last_updated < ${as_of} - INTERVAL (${project_idle_days}) DAY
), empty AS (
  SELECT p.project_id, p.pkey, p.pname, p.lead FROM tracker_projects p
  WHERE p.pname IS NOT NULL AND NOT starts_with(p.pname, '[Archived]')
    AND EXISTS (SELECT 1 FROM audit_log a WHERE a.summary = 'Project created'
                AND a.object_id = CAST(p.project_id AS VARCHAR)
                AND a.created < ${as_of} - INTERVAL (${project_idle_days}) DAY)
    AND NOT EXISTS (SELECT 1 FROM issue_docs i WHERE i.project_id = p.project_id)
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
), orph_sp AS (
  SELECT w.space_id, w.spacekey, w.spacename, list_sort(list(a.user_name)) AS usernames
  FROM wiki_spaces w
  JOIN space_permissions g ON g.space_id = w.space_id AND g.perm_type = 'SETSPACEPERMISSIONS'
  JOIN user_mapping m ON m.user_key = g.perm_user_key
  JOIN accounts a ON a.user_name = m.username AND a.app = 'wiki' AND a.active = 'F'
  WHERE w.status IS NOT NULL AND w.status <> 'ARCHIVED' AND w.spacename IS NOT NULL
    AND (SELECT max(lastmoddate) FROM space_content c WHERE c.space_id = w.space_id)
        < ${as_of} - INTERVAL (${space_idle_days}) DAY
  GROUP BY w.space_id, w.spacekey, w.spacename
),
wanted AS (
  SELECT trim(regexp_replace(lower(s), '\s+', ' ', 'g')) AS norm FROM (
    SELECT pname || ' Project Archive' AS s FROM stale UNION ALL SELECT pname || ' Project Archive' FROM empty
    UNION ALL SELECT spacename || ' Space Archive' FROM stale_sp UNION ALL SELECT spacename || ' Space Archive' FROM orph_sp)
)
SELECT issue_id, key, summary, CASE WHEN ends_with(norm, ' project archive') THEN 'project' ELSE 'space' END AS kind
FROM tickets t
WHERE (ends_with(norm, ' project archive') OR ends_with(norm, ' space archive'))
  AND NOT EXISTS (SELECT 1 FROM wanted w WHERE w.norm = t.norm)

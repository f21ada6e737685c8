-- Unarchived projects and spaces counted by whole days idle.
WITH p AS (
  SELECT 'project' AS kind, (SELECT max(updated) FROM issue_docs i WHERE i.project_id = t.project_id) AS last
  FROM tracker_projects t WHERE t.pname IS NOT NULL AND NOT starts_with(t.pname, '[Archived]')
), s AS (
  SELECT 'space' AS kind, (SELECT max(lastmoddate) FROM space_content c WHERE c.space_id = w.space_id) AS last
  FROM wiki_spaces w WHERE w.status IS NOT NULL AND w.status <> 'ARCHIVED'
), d AS (
  SELECT kind, floor((epoch_us(${as_of}) - epoch_us(last)) / 86400000000.0) AS days FROM (SELECT * FROM p UNION ALL SELECT * FROM s)
)
SELECT kind,
  CASE WHEN days IS NULL THEN 'none' WHEN days < 30 THEN '0-29' WHEN days < 90 THEN '30-89'
       WHEN days < 180 THEN '90-179' WHEN days < 365 THEN '180-364' ELSE '365+' END AS bucket,
  count(*) AS entities
FROM d GROUP BY ALL

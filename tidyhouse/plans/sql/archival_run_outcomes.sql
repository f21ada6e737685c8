-- Archive tickets per housekeeping run and pipeline, by what became of them.
WITH tickets AS (
  SELECT run_id, pipeline, target, created_key, applied_at FROM receipts
  WHERE action = 'create_ticket' AND http_status = 201 AND created_key IS NOT NULL
    AND pipeline IN ('stale_projects', 'empty_projects', 'stale_spaces', 'orphaned_spaces')
  QUALIFY row_number() OVER (PARTITION BY run_id, pipeline, target, seq ORDER BY applied_at, receipt_id) = 1
), entities AS (
  SELECT 'projects' AS kind, pkey AS target, starts_with(pname, '[Archived]') AS gone,
    (SELECT max(updated) FROM issue_docs i WHERE i.project_id = p.project_id) AS used
  FROM tracker_projects p QUALIFY row_number() OVER (PARTITION BY pkey ORDER BY project_id) = 1
  UNION ALL
  SELECT 'spaces', spacekey, status = 'ARCHIVED',
    (SELECT max(lastmoddate) FROM space_content c WHERE c.space_id = w.space_id)
  FROM wiki_spaces w QUALIFY row_number() OVER (PARTITION BY spacekey ORDER BY space_id) = 1
), latest AS (
  SELECT issue_id, arg_max(status_category, exported_at) AS category FROM issue_docs GROUP BY issue_id
), states AS (
  SELECT k.key, lower(category) AS category
  FROM (SELECT key, min(issue_id) AS issue_id FROM issue_docs GROUP BY key) k JOIN latest USING (issue_id)
), judged AS (
  SELECT run_id, pipeline, CASE WHEN gone THEN 'archived' WHEN used > applied_at THEN 'in_use'
    WHEN category IS NULL THEN 'lost' WHEN category <> 'done' THEN 'waiting' ELSE 'unfinished' END AS outcome
  FROM tickets t LEFT JOIN entities e ON e.target = t.target AND ends_with(t.pipeline, e.kind)
  LEFT JOIN states ON key = created_key
)
SELECT run_id, pipeline, count(*) AS tickets, count(*) FILTER (outcome = 'archived') AS archived,
  count(*) FILTER (outcome = 'in_use') AS in_use, count(*) FILTER (outcome = 'lost') AS lost,
  count(*) FILTER (outcome = 'waiting') AS waiting, count(*) FILTER (outcome = 'unfinished') AS unfinished
FROM judged GROUP BY ALL

-- One current row per issue from overlapping exports.
WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), v AS (SELECT issue_id, count(DISTINCT exported_at) AS versions FROM issue_docs GROUP BY issue_id)
SELECT l.issue_id, l.key, l.project_id, l.status_category, l.updated, l.exported_at, v.versions
FROM latest l JOIN v ON v.issue_id = l.issue_id

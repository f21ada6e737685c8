-- Each create action that succeeded, with the issue its first success created.
WITH tries AS (
  SELECT *, http_status = 201 AND created_key IS NOT NULL AS ok
  FROM receipts WHERE action IN ('create_ticket', 'create_issue')
), firsts AS (
  SELECT * FROM tries WHERE ok
  QUALIFY row_number() OVER (PARTITION BY run_id, pipeline, target, seq, action ORDER BY applied_at, receipt_id) = 1
)
SELECT run_id, pipeline, target, seq, action, f.created_key, f.applied_at, count(*) AS attempts,
  count(DISTINCT t.created_key) FILTER (t.ok) AS keys,
  f.created_key IN (SELECT key FROM issue_docs) AS exported
FROM firsts f JOIN tries t USING (run_id, pipeline, target, seq, action)
GROUP BY ALL

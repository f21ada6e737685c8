-- Every worklog of the sprint issues, commented first.
WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), sel AS (
  SELECT * FROM latest WHERE project_key = ${report_project}
    AND coalesce(len(list_intersect(sprint_ids, CAST(${report_sprints} AS BIGINT[]))) > 0, false)
), logs AS (
  SELECT key, summary, p, worklogs[p + 1] AS w FROM (SELECT *, unnest(range(len(worklogs))) AS p FROM sel)
)
SELECT key, summary, w.author.display_name AS author, w.time_spent AS timeSpent,
  replace(replace(replace(w.comment, chr(10), ''), chr(9), ''), chr(13), '') AS comment,
  CAST(p AS INTEGER) AS pos,
  CAST(row_number() OVER (PARTITION BY key ORDER BY w.comment IS NULL, p) AS INTEGER) AS line
FROM logs

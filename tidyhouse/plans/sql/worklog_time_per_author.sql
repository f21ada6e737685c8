-- Logged time per author in the sprint issues.
WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), sel AS (
  SELECT * FROM latest WHERE project_key = ${report_project}
    AND coalesce(len(list_intersect(sprint_ids, CAST(${report_sprints} AS BIGINT[]))) > 0, false)
), logs AS (
  SELECT key, summary, p, worklogs[p + 1] AS w FROM (SELECT *, unnest(range(len(worklogs))) AS p FROM sel)
), parsed AS (
  SELECT w.author.name AS author,
    CASE WHEN regexp_full_match(w.time_spent, '[0-9]{1,12}[wdhm]( [0-9]{1,12}[wdhm])*') THEN
      list_sum(list_transform(string_split(w.time_spent, ' '), lambda x:
        CAST(x[1:-2] AS BIGINT) * CASE x[-1] WHEN 'w' THEN ${days_per_week} * ${hours_per_day} * 3600
          WHEN 'd' THEN ${hours_per_day} * 3600 WHEN 'h' THEN 3600 ELSE 60 END))
    END AS seconds
  FROM logs
)
SELECT author, count(*) AS worklogs, CAST(coalesce(sum(seconds), 0) AS BIGINT) AS seconds,
       count(*) FILTER (WHERE seconds IS NULL) AS unparsed
FROM parsed GROUP BY author

-- Exported issue versions that break the rules the jobs rely on.
WITH v AS (SELECT DISTINCT ON (issue_id, exported_at) * FROM issue_docs),
p AS (
  SELECT issue_id, exported_at, unnest([
    CASE WHEN NOT EXISTS (SELECT 1 FROM tracker_projects t WHERE t.project_id = v.project_id) THEN 'unknown_project' END,
    CASE WHEN NOT coalesce(starts_with(key, project_key || '-')
      AND regexp_full_match(key[length(project_key) + 2:], '0|[1-9][0-9]*'), false) THEN 'bad_key' END,
    CASE WHEN updated IS NULL THEN 'missing_updated' END,
    CASE WHEN updated < created THEN 'updated_before_created' END,
    CASE WHEN summary IS NULL OR regexp_full_match(summary, '\s*') THEN 'empty_summary' END,
    CASE WHEN status_category IS NULL OR status_category NOT IN ('new', 'indeterminate', 'done') THEN 'odd_status_category' END
  ]) AS problem FROM v
)
SELECT * FROM p WHERE problem IS NOT NULL

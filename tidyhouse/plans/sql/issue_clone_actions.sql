-- One linked copy per latest issue of the chosen project.
WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
)
SELECT key AS source_key, summary,
  list_filter(custom_fields, lambda f: f.field_id = ${clone_copy_field})[1].value AS custom_value,
  priority.id AS priority_id, priority.name AS priority_name,
  list_transform(components, lambda c: c.name) AS components,
  list_transform(fix_versions, lambda c: c.name) AS fix_versions,
  'includes' AS link_type
FROM latest WHERE project_key = ${clone_project_key}

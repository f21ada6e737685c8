-- Open tickets holding every word of a candidate's archive summary.
WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
), cands AS (
  SELECT 'project' AS kind, project_id AS entity_id, pname || ' Project Archive' AS wanted_summary
  FROM tracker_projects WHERE pname IS NOT NULL AND NOT starts_with(pname, '[Archived]')
  UNION ALL
  SELECT 'space', space_id, spacename || ' Space Archive' FROM wiki_spaces
  WHERE spacename IS NOT NULL AND status IS NOT NULL AND status <> 'ARCHIVED'
), wanted AS (
  SELECT *, trim(regexp_replace(lower(wanted_summary), '\s+', ' ', 'g')) AS wanted FROM cands
),
tok AS (
  SELECT *, list_distinct(list_filter(regexp_split_to_array(lower(wanted_summary), '[^\p{L}\p{N}]+'), lambda x: x <> '')) AS want
  FROM wanted
), ttok AS (
  SELECT *, list_distinct(list_filter(regexp_split_to_array(lower(summary), '[^\p{L}\p{N}]+'), lambda x: x <> '')) AS have
  FROM tickets
)
SELECT c.kind, c.entity_id, t.key AS ticket_key, t.norm = c.wanted AS exact
FROM tok c JOIN ttok t ON list_has_all(t.have, c.want)

-- Every open issue and whether it offers the close transition.
WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
)
SELECT issue_id, key, len(list_filter(transitions, lambda x: x.name = ${close_transition})) > 0 AS closable,
       list_filter(transitions, lambda x: x.name = ${close_transition})[1].id AS close_id
FROM tickets

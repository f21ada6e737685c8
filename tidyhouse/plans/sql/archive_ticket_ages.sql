-- How long each open archive ticket has waited and its reminders.
WITH latest AS (
  SELECT * FROM issue_docs QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), t AS (
  SELECT issue_id, key, created, comments, trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
), arch AS (
  SELECT *, list_filter(comments, lambda c: regexp_full_match(c.body, 'Please, provide an update \[~[^\]]+\]')) AS rem
  FROM t WHERE ends_with(norm, ' project archive') OR ends_with(norm, ' space archive')
)
SELECT issue_id, key, CASE WHEN ends_with(norm, ' project archive') THEN 'project' ELSE 'space' END AS kind,
  CAST(floor((epoch_us(${as_of}) - epoch_us(created)) / 86400000000.0) AS INTEGER) AS age_days,
  CAST(len(rem) AS BIGINT) AS reminders,
  list_max(list_transform(rem, lambda c: c.created)) AS last_reminder_at,
  CAST(floor((epoch_us(${as_of}) - epoch_us(list_max(list_transform(rem, lambda c: c.created)))) / 86400000000.0) AS INTEGER) AS days_since_reminder
FROM arch

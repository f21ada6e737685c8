-- Open archive tickets and reminders waiting on each person.
WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
),
arch AS (SELECT * FROM tickets WHERE ends_with(norm, ' project archive') OR ends_with(norm, ' space archive')),
c AS (SELECT issue_id, unnest(comments).body AS body FROM arch)
SELECT regexp_extract(body, '^Please, provide an update \[~([^\]]+)\]$$', 1) AS "user",
       count(DISTINCT issue_id) AS tickets, count(*) AS reminders
FROM c WHERE regexp_full_match(body, 'Please, provide an update \[~[^\]]+\]')
GROUP BY 1

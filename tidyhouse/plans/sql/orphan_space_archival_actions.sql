-- An archive ticket for each orphaned space without one.
WITH latest AS (
  SELECT * FROM issue_docs
  QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY exported_at DESC) = 1
), tickets AS (
  SELECT issue_id, key, summary, comments, transitions,
         trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) AS norm
  FROM latest WHERE lower(status_category) <> 'done'
), orph_sp AS (
  SELECT w.space_id, w.spacekey, w.spacename, list_sort(list(a.user_name)) AS usernames
  FROM wiki_spaces w
  JOIN space_permissions g ON g.space_id = w.space_id AND g.perm_type = 'SETSPACEPERMISSIONS'
  JOIN user_mapping m ON m.user_key = g.perm_user_key
  JOIN accounts a ON a.user_name = m.username AND a.app = 'wiki' AND a.active = 'F'
  WHERE w.status IS NOT NULL AND w.status <> 'ARCHIVED' AND w.spacename IS NOT NULL
    AND (SELECT max(lastmoddate) FROM space_content c WHERE c.space_id = w.space_id)
        < ${as_of} - INTERVAL (${space_idle_days}) DAY
  GROUP BY w.space_id, w.spacekey, w.spacename
),
f AS (SELECT *, ${wiki_url} || '/' || spacekey || '/' || replace(replace(url_encode(spacename), '%20', '+'), '~', '%7E') AS u FROM orph_sp o
      WHERE NOT EXISTS (SELECT 1 FROM tickets t
        WHERE t.norm = trim(regexp_replace(lower(o.spacename || ' Space Archive'), '\s+', ' ', 'g'))))
SELECT spacekey AS target, 'create_ticket' AS action, ${orphan_assignee} AS assignee,
  spacename || ' Space Archive' AS text, u AS url, ${space_ticket_detail} || ' ' || spacename || ' ' || u AS description
FROM f

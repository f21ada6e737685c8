-- The active user who contributed most to each space without an active admin.
WITH idle AS (
  SELECT w.space_id, w.spacekey, w.spacename FROM wiki_spaces w
  WHERE w.status IS NOT NULL AND w.status <> 'ARCHIVED' AND w.spacename IS NOT NULL
    AND (SELECT max(lastmoddate) FROM space_content c WHERE c.space_id = w.space_id)
        < ${as_of} - INTERVAL (${space_idle_days}) DAY
), admins AS (
  SELECT g.space_id, a.user_name, a.active
  FROM space_permissions g
  JOIN user_mapping m ON m.user_key = g.perm_user_key
  JOIN accounts a ON a.user_name = m.username AND a.app = 'wiki'
  WHERE g.perm_type = 'SETSPACEPERMISSIONS'
), orphaned AS (
  SELECT DISTINCT i.space_id, i.spacekey FROM idle i JOIN admins a ON a.space_id = i.space_id AND a.active = 'F'
  WHERE NOT EXISTS (SELECT 1 FROM admins b WHERE b.space_id = i.space_id AND b.active = 'T')
), people AS (
  SELECT space_id, creator, count(DISTINCT content_id) AS n, max(lastmoddate) AS last FROM space_content
  WHERE creator IN (SELECT user_name FROM accounts WHERE app = 'wiki' AND active = 'T')
  GROUP BY space_id, creator
), best AS (
  SELECT * FROM people
  QUALIFY row_number() OVER (PARTITION BY space_id ORDER BY n DESC, last DESC NULLS LAST, creator) = 1
)
SELECT o.space_id, o.spacekey, creator AS successor, coalesce(n, 0) AS contributions, last AS last_contribution
FROM orphaned o LEFT JOIN best b ON b.space_id = o.space_id

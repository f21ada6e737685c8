-- Orphaned spaces with no active admin left.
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
)
SELECT i.space_id, i.spacekey, i.spacename, list_sort(list(a.user_name)) AS usernames
FROM idle i JOIN admins a ON a.space_id = i.space_id AND a.active = 'F'
WHERE NOT EXISTS (SELECT 1 FROM admins b WHERE b.space_id = i.space_id AND b.active = 'T')
GROUP BY i.space_id, i.spacekey, i.spacename

-- What people with only deactivated accounts still hold.
WITH departed AS (
  SELECT lower_user_name AS u FROM accounts GROUP BY lower_user_name
  HAVING count(*) = count(*) FILTER (WHERE active = 'F')
), h AS (
  SELECT lower(lead) AS u, 'project_lead' AS kind, pkey AS item FROM tracker_projects
  WHERE pname IS NOT NULL AND NOT starts_with(pname, '[Archived]')
  UNION ALL
  SELECT lower(m.username), 'space_admin', w.spacekey FROM space_permissions g
  JOIN user_mapping m ON m.user_key = g.perm_user_key JOIN wiki_spaces w ON w.space_id = g.space_id
  WHERE g.perm_type = 'SETSPACEPERMISSIONS' AND w.status IS DISTINCT FROM 'ARCHIVED'
  UNION ALL
  SELECT lower_child_name, 'license_group', parent_name FROM memberships
  WHERE app = 'codehost' AND starts_with(parent_name, ${license_prefix})
)
SELECT DISTINCT h.u AS "user", h.kind, h.item FROM h JOIN departed d ON d.u = h.u

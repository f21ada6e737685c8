-- Unarchived projects whose lead is missing, unknown, deactivated or differs in case.
WITH t AS (SELECT user_name, active FROM accounts WHERE app = 'tracker'),
r AS (
  SELECT p.project_id, p.pkey, p.lead,
    CASE WHEN p.lead IS NULL THEN 'no_lead'
         WHEN EXISTS (SELECT 1 FROM t WHERE t.user_name = p.lead AND t.active = 'T') THEN 'active'
         WHEN EXISTS (SELECT 1 FROM t WHERE lower(t.user_name) = lower(p.lead) AND t.active = 'T') THEN 'case_mismatch'
         WHEN EXISTS (SELECT 1 FROM t WHERE lower(t.user_name) = lower(p.lead)) THEN 'inactive'
         ELSE 'unknown' END AS reason
  FROM tracker_projects p WHERE p.pname IS NOT NULL AND NOT starts_with(p.pname, '[Archived]')
)
SELECT * FROM r WHERE reason <> 'active'

-- Accounts whose flags, logins or names cannot be relied on.
WITH attrs AS (SELECT user_id, app, unnest(attributes) AS a FROM accounts)
SELECT DISTINCT * FROM (
  SELECT user_id, app, 'bad_active_flag' AS problem, active AS value FROM accounts
  WHERE active IS NULL OR active NOT IN ('T', 'F')
  UNION ALL
  SELECT user_id, app, 'bad_login_value', a.value FROM attrs
  WHERE a.name = 'lastAuthenticationTimestamp' AND NOT coalesce(regexp_full_match(a.value, '-?[0-9]+'), false)
  UNION ALL
  SELECT user_id, app, 'missing_login', NULL FROM accounts
  WHERE app = 'codehost' AND NOT EXISTS (SELECT 1 FROM attrs t WHERE t.user_id = accounts.user_id AND t.a.name = 'lastAuthenticationTimestamp')
  UNION ALL
  SELECT user_id, app, 'missing_display_name', NULL FROM accounts WHERE display_name IS NULL
)

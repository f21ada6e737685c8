-- Non-empty bot commands and their routes.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM chat_events), ment AS (
  SELECT event_id, instance, poll_id, channel, event_ts, received_at,
    regexp_replace(split_part(substr(text, length(${bot_id}) + 4), chr(10), 1), '^\s+|\s+$$', '', 'g') AS command
  FROM ev WHERE type = 'message' AND NOT has_subtype AND text IS NOT NULL
    AND starts_with(text, '<@' || ${bot_id} || '>')
)
SELECT event_id, instance, channel, command, CASE WHEN starts_with(command, 'bitbucket license') THEN 'codehost'
    WHEN starts_with(command, 'jira license') THEN 'tracker'
    WHEN starts_with(command, 'confluence license') THEN 'wiki'
    WHEN starts_with(command, 'license') THEN 'all'
    WHEN starts_with(command, 'expiration date') THEN 'expiry' ELSE 'help' END AS route FROM ment WHERE command <> ''

-- Commands addressed to the bot.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM chat_events), ment AS (
  SELECT event_id, instance, poll_id, channel, event_ts, received_at,
    regexp_replace(split_part(substr(text, length(${bot_id}) + 4), chr(10), 1), '^\s+|\s+$$', '', 'g') AS command
  FROM ev WHERE type = 'message' AND NOT has_subtype AND text IS NOT NULL
    AND starts_with(text, '<@' || ${bot_id} || '>')
)
SELECT event_id, instance, poll_id, channel, command FROM ment

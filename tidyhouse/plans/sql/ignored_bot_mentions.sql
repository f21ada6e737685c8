-- Messages mentioning the bot that get no answer, with the reason.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM chat_events), r AS (
  SELECT event_id, instance, channel,
    CASE WHEN has_subtype THEN 'has_subtype'
      WHEN NOT starts_with(text, '<@' || ${bot_id} || '>') THEN 'not_at_start'
      WHEN regexp_replace(split_part(substr(text, length(${bot_id}) + 4), chr(10), 1), '^\s+|\s+$$', '', 'g') = '' THEN 'empty_command' END AS reason
  FROM ev WHERE type = 'message' AND contains(text, '<@' || ${bot_id} || '>')
)
SELECT * FROM r WHERE reason IS NOT NULL

-- Each distinct chat event once, with its number of copies.
SELECT event_id, any_value(instance) AS instance, any_value(poll_id) AS poll_id, any_value(type) AS type,
  any_value(text) AS text, any_value(channel) AS channel, any_value(event_ts) AS event_ts,
  any_value(received_at) AS received_at, count(*) AS copies
FROM chat_events GROUP BY event_id

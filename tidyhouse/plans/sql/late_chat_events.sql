-- Chat events that reached the bot long after they happened.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM chat_events)
SELECT event_id, instance, type, event_ts,
  CAST(floor((epoch_us(received_at) - epoch_us(event_ts)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM ev WHERE floor((epoch_us(received_at) - epoch_us(event_ts)) / 1000000.0) > ${late_threshold_seconds}

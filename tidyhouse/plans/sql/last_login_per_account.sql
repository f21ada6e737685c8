-- Latest readable login and days since, per account.
WITH logins AS (
  SELECT a.*, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(CAST(u.attr.value AS BIGINT)) AS login
  FROM accounts a, (SELECT unnest(a2.attributes) AS attr, a2.user_id AS uid FROM accounts a2) u
  WHERE u.uid = a.user_id AND u.attr.name = 'lastAuthenticationTimestamp'
    AND regexp_full_match(u.attr.value, '-?[0-9]{1,15}')
), last AS (SELECT user_id, max(login) AS last_login FROM logins GROUP BY user_id)
SELECT a.user_id, a.app, a.directory_id, a.user_name, l.last_login,
       CAST(floor((epoch_us(${as_of}) - epoch_us(l.last_login)) / 86400000000.0) AS INTEGER) AS idle_days
FROM accounts a LEFT JOIN last l ON l.user_id = a.user_id

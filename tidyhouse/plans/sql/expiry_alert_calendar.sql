-- Upcoming dates on which each instance's tracker-license alert will fire.
WITH raw AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS jb, CASE WHEN regexp_matches(body, '(?i)<time(\s[^>]*)?/?>') THEN regexp_extract(body, '(?i)<time(\s[^>]*)?/?>', 0) END AS ttag,
    CASE WHEN json_valid(body) AND json_type(jb) = 'OBJECT' THEN json_extract_string(jb, '$$.expiryDateString') END AS js
  FROM snapshots WHERE kind IN ('codehost_license', 'tracker_license')
), txt AS (
  SELECT *, CASE WHEN kind = 'codehost_license' THEN CASE WHEN regexp_matches(ttag, '(?i)\stitle\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))')
    THEN regexp_extract(ttag, '(?i)\stitle\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 1)
      || regexp_extract(ttag, '(?i)\stitle\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 2)
      || regexp_extract(ttag, '(?i)\stitle\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s"''>]+))', 3) END ELSE js END AS t FROM raw
), dated AS (
  SELECT *, CASE
    WHEN kind = 'codehost_license' THEN
      CASE WHEN regexp_full_match(array_to_string(string_split(t, ' ')[1:3], ' '), '[0-9]{1,2} [A-Za-z]+ [0-9]{4}')
        THEN CAST(try_strptime(array_to_string(string_split(t, ' ')[1:3], ' '), '%d %B %Y') AS DATE) END
    ELSE CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN
      CAST(try_strptime(
        CAST(CASE WHEN CAST(string_split(t, '/')[3] AS INTEGER) >= 69 THEN 1900 ELSE 2000 END + CAST(string_split(t, '/')[3] AS INTEGER) AS VARCHAR)
        || '-' || string_split(t, '/')[1] || '-' || string_split(t, '/')[2], '%Y-%m-%d') AS DATE) END
  END AS d FROM txt
), days AS (
  SELECT snapshot_id, instance, captured_at, kind, CASE WHEN http_status = 200 THEN d END AS expiry,
    CAST(date_diff('day', CAST(timezone('UTC', captured_at) AS DATE), CASE WHEN http_status = 200 THEN d END) AS INTEGER) AS days_left
  FROM dated
), lat AS (
  SELECT instance, kind, arg_max(expiry, (captured_at, snapshot_id)) AS expiry FROM days
  WHERE expiry IS NOT NULL AND captured_at <= ${as_of} GROUP BY instance, kind
), esum AS (
  SELECT instance,
    max(expiry) FILTER (WHERE kind = 'codehost_license') AS codehost_expiry,
    max(expiry) FILTER (WHERE kind = 'tracker_license') AS tracker_expiry
  FROM lat GROUP BY instance
), summary AS (
  SELECT instance, codehost_expiry, tracker_expiry,
    CAST(date_diff('day', CAST(timezone('UTC', ${as_of}) AS DATE), codehost_expiry) AS INTEGER) AS codehost_days,
    CAST(date_diff('day', CAST(timezone('UTC', ${as_of}) AS DATE), tracker_expiry) AS INTEGER) AS tracker_days
  FROM esum
),
marks AS (
  SELECT 'milestone' AS kind, unnest(${milestones}) AS days_left
  UNION ALL SELECT 'daily_from', ${alert_within}
), planned AS (
  SELECT s.instance, s.tracker_expiry, m.kind, CAST(s.tracker_expiry - CAST(m.days_left AS INTEGER) AS DATE) AS planned,
    CAST(timezone('UTC', ${as_of}) AS DATE) AS today
  FROM summary s, marks m WHERE s.tracker_expiry IS NOT NULL
), upcoming AS (
  SELECT *, CASE WHEN kind = 'daily_from' THEN greatest(planned, CAST(today + 1 AS DATE)) ELSE planned END AS alert_date FROM planned
)
SELECT instance, alert_date, kind, CAST(date_diff('day', alert_date, tracker_expiry) AS INTEGER) AS days_left
FROM upcoming WHERE alert_date > today
